"""Allow and block decisions on web addresses by the longest rule that fits.

The rules form a trie over host labels from the last to the first, then over
path segments. It is broadcast, and each address walks down it once, whatever
the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict and rule: a host with all its subdomains, and how the path begins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Rules that may be sent to every executor, some 500 MB as a trie.
MAX_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """A node has children by host label or path segment, and the rules that end in it by the beginning of the next segment."""

    __slots__ = ("begun", "below", "reach")

    def __init__(self) -> None:
        self.below: dict[str, RuleTrie] = {}
        self.begun: dict[str, tuple[str, str]] = {}
        self.reach = -1  # length of the longest beginning

    def add(self, verdict: str, rule: str) -> None:
        host, slash, path = rule.partition("/")
        *segments, begin = (slash + path).split("/")
        node = self
        for label in [*reversed(host.lower().split(".")), *["/" + s for s in segments]]:
            node = node.below.setdefault(label, RuleTrie())
        if node.begun.get(begin, ("allow",))[0] == "allow":  # a rule that is both allowed and blocked blocks
            node.begun[begin] = (verdict, rule)
            node.reach = max(node.reach, len(begin))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the longest rule that fits; of two of one length, the one with the longer host."""
        best, node, segments = None, self, path.split("/")
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            inner = node
            for segment in segments:
                for length in range(min(len(segment), inner.reach) + 1):
                    found = inner.begun.get(segment[:length])
                    if found and (best is None or len(found[1]) >= len(best[1])):
                        best = found
                inner = inner.below.get("/" + segment)
                if inner is None:
                    break
        return best


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The id column, ``host``, ``path``, ``rule`` and ``verdict`` of each row's address.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; the path follows up to ``?`` or ``#``. Both are empty for
    NULL and for an address without ``://``. A rule fits its host, all subdomains
    and every path that begins like its own. The longest rule decides; without
    any, ``rule`` is NULL and the verdict is ``default``. Repeated rows each give
    a row, and other columns are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that fit into every executor")
    trie = RuleTrie()
    for verdict, rule in rules:
        trie.add(verdict, rule)
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.longest(host, path) or (default, None) for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            verdicts, fitting = (pa.array([x[i] for x in found], pa.string()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, fitting, verdicts], ["id", "host", "path", "rule", "verdict"])

    url = F.coalesce(url_column, F.lit(""))
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(after, F.length(host) + 1, F.length(after)), "^[^?#]*", 0)
    rows = pages.select(F.col(id_column).alias("id"), F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_column)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
