"""How far the sources of a language differ in their words.

Every term has a probability in each source, smoothed by one occurrence. Two
sources are compared by a chi-square sum over all kept terms of the language.
Most terms occur in few sources, so the sum is built from what all terms would
give if they occurred nowhere, from corrections for terms of one source, and
from corrections for terms that both sources have.

The last ones come from a frequent-pattern tree. Each term is a path of its
sources in order, with its probability in each; terms with equal beginnings
share nodes. A pair of a node and an ancestor stands for all terms that pass
through the node, so its correction is computed once and multiplied.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.operators.ordering import assign_ids
from registrar.sources.scratch import sent_whole_if_small, written_once

#: Probabilities are whole numbers of this part.
SCALE = 1_000_000_000
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 500_000
#: ASCII bytes that are no letters part terms; A-Z count as lower case.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII."""
    return (text or "").encode().translate(_LETTERS).split()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term`` with occurrences (``n``) and documents that have it (``docs``), in partial sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents_with = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in occurrences.items():
                columns = [pa.array([x] * len(found), pa.string()) for x in (lang, source)]
                columns += [pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64()), pa.array([documents_with[lang, source][term] for term in found], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents_with.clear()

        held = 0
        for batch in batches:
            for *group, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                found, with_it = occurrences[tuple(group)], documents_with[tuple(group)]
                held -= len(found)
                found.update(words := terms(text))
                with_it.update(set(words))
                held += len(found)
                if held > HELD_TERMS:
                    yield from counted()
                    held = 0
        yield from counted()

    texts = documents.select("lang", "source", "text").where("text <> ''")
    return texts.mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def probability(count: Column, size: Column, kept: Column) -> Column:
    """``1 + floor(SCALE (count + 1) / (size + kept))`` without overflow."""
    above, below = (count + 1).cast("decimal(18)") * F.lit(SCALE).cast("decimal(10)"), (size + kept).cast("decimal(18)")
    return 1 + F.call_function("div", above, below)


def divergence(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / q)``; all terms of a source together stay below 2^61."""
    return F.call_function("div", (p - q) * (p - q), q)


class PatternTree:
    """Paths of (source, probability, probability of a term that is absent) with the number of terms through each node."""

    def __init__(self) -> None:
        self.children: dict[tuple, int] = {}
        self.parents: list[int] = []
        self.nodes: list[tuple[int, int, int]] = []
        self.terms: list[int] = []

    def insert(self, path: list[tuple[int, int, int]], times: int) -> None:
        at = -1
        for node in path:
            below = self.children.setdefault((at, node), len(self.nodes))
            if below == len(self.nodes):
                self.parents.append(at)
                self.nodes.append(node)
                self.terms.append(0)
            self.terms[below] += times
            at = below

    def pair_corrections(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Two sources and what terms that both have add to their divergence, in partial sums by distance in the tree."""
        source, p, absent = np.array(self.nodes, np.int64).reshape(-1, 3).T
        parents, times = np.array(self.parents, np.int64), np.array(self.terms, np.int64)
        width = int(source.max(initial=0)) + 1

        def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) ** 2 // q

        node, above = np.arange(len(parents)), parents
        while len(node := node[above >= 0]):
            above = above[above >= 0]
            for a, b in ((node, above), (above, node)):
                both = f(p[a], p[b]) - f(p[a], absent[b]) - f(absent[a], p[b]) + f(absent[a], absent[b])
                pairs, place = np.unique(source[a] * width + source[b], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, place, both * times[node])
                yield pairs // width, pairs % width, sums
            above = parents[above]


def shared_term_corrections(kept: DataFrame) -> DataFrame:
    """``lang, source, item, value``: what terms of both sources add, in partial sums."""
    rows = kept.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "absent"))).alias("path"))
    rows = rows.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("times"))
    # Equal beginnings come to one task, however many terms there are.
    parts = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = written_once(rows, "term-rows").repartitionByRange(parts, "lang", "path").sortWithinPartitions("lang", "path")

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: dict[tuple[str, str], int] = {}
            tree = PatternTree()
            for lang, path, times in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                tree.insert([(names.setdefault((lang, x["source"]), len(names)), x["p"], x["absent"]) for x in path], times)
            langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
            for left, right, value in tree.pair_corrections():
                columns = [langs.take(pa.array(left)), sources.take(pa.array(left)), sources.take(pa.array(right)), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return rows.mapInArrow(correct, "lang string, source string, item string, value long")


def source_divergence(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source is from the others of its language, and its most typical terms.

    Terms are runs of letters and of characters beyond ASCII, A-Z as lower
    case; a language keeps those that at least ``min_documents`` of its
    documents have. Columns ``lang, source, part, item, value, rank``. In the
    part ``pair`` the item is another source of the language and the value
    their divergence over all kept terms (0 if there are none). In the part
    ``term`` it is one of the ``top_terms`` terms that are likelier in the
    source than in the language, by the term's own divergence from it. Ranks
    go by falling value, then by item in byte order. NULL texts, languages and
    sources are read as ''; repeated rows count each; other columns are ignored.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    # Dealt by term alone, so that the sums by source and by language need one shuffle.
    counts = term_counts(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("*", F.sum("docs").over(of_term).alias("all_docs"), F.sum("n").over(of_term).alias("all_n"))
    counts = written_once(counts.where(F.col("all_docs") >= min_documents).select("lang", "source", F.col("term").cast("string").alias("term"), "n", "all_n"), "terms")

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = counts.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_distinct("term").alias("kept"))
    groups = documents.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = written_once(groups.fillna(0, ["size", "lang_size", "kept"]), "sources")
    absent = F.when(F.col("kept") > 0, probability(F.lit(0), F.col("size"), F.col("kept")))
    groups = sent_whole_if_small(groups).withColumn("absent", absent)
    kept = counts.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("size"), F.col("kept")))

    p, q, missing, other_missing = F.col("p"), F.col("other_p"), F.col("absent"), F.col("other_absent")
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    nowhere = groups.join(others, "lang").where("source <> item")
    nowhere = nowhere.select("lang", "source", "item", F.coalesce(F.col("kept") * divergence(missing, other_missing), F.lit(0)).alias("value"))
    alone = kept.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item")
    there = F.struct("lang", "source", "item", (F.col("times") * (divergence(p, other_missing) - divergence(missing, other_missing))).alias("value"))
    back = F.struct("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * (divergence(other_missing, p) - divergence(other_missing, missing))).alias("value"))
    sums = nowhere.unionByName(alone.select(F.inline(F.array(there, back)))).unionByName(shared_term_corrections(kept))
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    typical = kept.withColumn("other_p", probability(F.col("all_n"), F.col("lang_size"), F.col("kept"))).where("p > other_p")
    typical = written_once(typical.select("lang", "source", F.col("term").alias("item"), divergence(p, q).alias("value")), "typical-terms")
    # Ranks come from one distributed sort, so no source has to fit into a task.
    placed = assign_ids(typical, [F.col("lang"), F.col("source"), F.desc("value"), F.col("item")], F.lit(0), "place")
    before = sent_whole_if_small(written_once(placed.groupBy("lang", "source").agg((F.min("place") - 1).alias("before")), "first-terms"))
    ranked = placed.join(before, ["lang", "source"]).withColumn("rank", (F.col("place") - F.col("before")).cast("int")).where(F.col("rank") <= top_terms)
    return pairs.unionByName(ranked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def corpus_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the 200 most typical terms of each."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
