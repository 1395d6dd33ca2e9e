"""Removal of long byte strings that occur more than once in a corpus.

Suffix arrays find every repeat of at least ``length`` bytes, but one array
over a corpus fits no machine. So strings are dealt out by content: each string
of ``length`` bytes belongs to the gram in it with the smallest hash, its
anchor. Equal strings have the same anchor at the same place, so they meet in
one shard, whatever documents they are from. Only anchors that occur twice
matter, and equal surroundings of an anchor are sent once. Each shard sorts
its suffixes by prefix doubling that goes on only within groups that are still
equal; neighbours in that order whose common prefix is long enough are repeats.

A passage that very many documents share gives its outer anchors as many
different surroundings, too many for one shard. The strings of such anchors are
counted by a hash of all their bytes instead, which splits them up further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.shingles import _powers, mixed
from registrar.sources.scratch import sent_whole_if_small, written_once

LENGTH = 200
GRAM = 64
#: Bytes of text that one shard sorts, on average. An anchor with more is not sorted, so none fills several shards.
SHARD_BYTES = 3 << 19
_PLACE_BITS = np.uint64(0xFFFFF)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window."""
    span, size = 1, len(values) - width + 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span : width - span + size])


def strings_by_anchor(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``length``-byte strings with the same anchor.

    Returns the anchor's hash, a hash of all bytes that the run's strings
    cover, the first start and the number of starts. Depends on nothing outside
    the strings.
    """
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])))
    hashes = mixed((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    # The low bits tell places of equal grams apart, so that a periodic text has a run for each of them.
    places = np.arange(len(hashes), dtype=np.uint64) & _PLACE_BITS
    lowest = _smallest(hashes & ~_PLACE_BITS | places, length - gram + 1)
    first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    count = np.diff(np.append(first, len(lowest)))
    around = mixed((sums[first + count + length - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    return (lowest[first] & ~_PLACE_BITS).view(np.int64), around.view(np.int64), first, count


def string_hashes(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A hash of each string of ``length`` bytes, by its start."""
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])))
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1]).view(np.int64)


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by at least their first ``depth`` bytes, and the first eight bytes at each place as a number."""
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.zeros(size, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + size]
    places = np.arange(size, dtype=np.int32)
    order = np.argsort(words).astype(np.int32)
    ranked = words[order]
    heads = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    rank = np.empty(size + 1, np.int32)
    rank[size] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, places, 0))
    sorted_bytes = 8
    while sorted_bytes < depth:
        alone = heads & np.append(heads[1:], True)
        tied = places[~alone]
        if not len(tied):
            break
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) * (size + 1) + rank[np.minimum(suffixes + sorted_bytes, size)] + 1
        inner = np.argsort(keys)
        order[tied], keys = suffixes[inner], keys[inner]
        heads[tied] |= np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order] = np.maximum.accumulate(np.where(heads, places, 0))
        sorted_bytes *= 2
    return order, words


def repeated_starts(data: np.ndarray, wanted: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the wanted starts begin a string of ``length`` bytes that another wanted start begins too."""
    order, words = suffix_order(data, length)
    order = order[wanted[order]]
    left, right = order[:-1], order[1:]
    for at in [*range(0, length - 7, 8), length - 8]:  # neighbours' common prefix, eight bytes at a time
        same = words[left + at] == words[right + at]
        left, right = left[same], right[same]
    found = np.zeros(len(data), bool)
    found[left] = found[right] = True
    return found


def _sorted_shard(length: int, shard: pd.DataFrame) -> pd.DataFrame:
    data = np.frombuffer(b"".join(shard["bytes"]), np.uint8)
    ends = np.cumsum(shard["bytes"].map(len).to_numpy())
    counts = shard["count"].to_numpy()
    starts = ends - counts - length + 1
    steps = np.zeros(len(data) + 1, np.int64)
    steps[starts] += 1
    np.add.at(steps, starts + counts, -1)
    found = repeated_starts(data, np.cumsum(steps)[:-1] > 0, length)
    masks = [np.packbits(found[s : s + n] | (times > 1)).tobytes() for s, n, times in zip(starts, counts, shard["times"], strict=True)]
    out = pd.DataFrame({"anchor": shard["anchor"], "around": shard["around"], "mask": masks})
    return out[[any(mask) for mask in masks]]


def _counted_runs(texts: DataFrame, frequent: np.ndarray, length: int) -> DataFrame:
    """``id, node, place, mask`` of the runs of the given anchors in which repeats start, by counting each string's hash."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row, node in enumerate(batch.column(1).to_pylist()):
                if node in seen:
                    continue
                seen.add(node)
                data = np.frombuffer(batch.column(2)[row].as_py().encode(), np.uint8)
                anchor, _, first, count = strings_by_anchor(data, length)
                chosen = np.flatnonzero(np.isin(anchor, shared.value))
                if len(chosen):
                    hashes = string_hashes(data, length)
                    anchor, first, count = anchor[chosen], first[chosen], count[chosen]
                    values = np.concatenate([hashes[f : f + n] for f, n in zip(first, count, strict=True)])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(values))
                    same = [pa.array([batch.column(i)[row].as_py()] * len(chosen), pa.int64()) for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(anchor), pa.array(first << 16 | count), lists], ["id", "node", "anchor", "place", "strings"])

    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for place, starts in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
                found = np.zeros(place & 0xFFFF, bool)
                found[starts.values.to_numpy()] = True
                bits.append(np.packbits(found).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(bits, pa.binary())], ["id", "node", "place", "mask"])

    found = written_once(texts.where("text IS NOT NULL").mapInArrow(strings, "id long, node long, anchor long, place long, strings array<long>"), "strings")
    counts = found.select("anchor", F.explode("strings").alias("string")).groupBy("anchor", "string").count()
    repeats = sent_whole_if_small(written_once(counts.where("count > 1").select("anchor", "string"), "repeats"))
    starts = found.select("id", "node", "anchor", "place", F.posexplode("strings").alias("start", "string")).join(repeats, ["anchor", "string"])
    return starts.groupBy("id", "node", "place").agg(F.collect_list("start").alias("starts")).mapInArrow(masks, "id long, node long, place long, mask binary")


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, node, runs`` for the rows ``id, node, text`` in which strings start that occur elsewhere.

    Neither ``id`` nor ``node`` is NULL. Rows with the same ``node`` have the same text. A run tells its first start
    and, as bits, which of the starts from there begin a repeat. A text that
    several rows have may be looked at once.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row, node in enumerate(batch.column(1).to_pylist()):
                if node in seen:
                    continue
                seen.add(node)
                anchor, around, first, count = strings_by_anchor(np.frombuffer(batch.column(2)[row].as_py().encode(), np.uint8), length)
                if len(anchor):
                    same = [pa.array(np.full(len(anchor), batch.column(i)[row].as_py(), np.int64)) for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*same, *map(pa.array, (anchor, around, first << 16 | count))], ["id", "node", "anchor", "around", "place"])

    found = texts.where("text IS NOT NULL").mapInArrow(anchors, "id long, node long, anchor long, around long, place long")
    uses = found.groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = written_once(found.join(sent_whole_if_small(written_once(uses, "uses")), "anchor"), "anchors")
    first = F.min(F.struct("id", "node", "place")).alias("first")
    chosen = written_once(repeated.groupBy("anchor", "around").agg(F.count("*").alias("times"), first).select("anchor", "around", "times", "first.*"), "surroundings")
    sizes = chosen.groupBy("anchor").agg(F.sum(F.col("place").bitwiseAND(0xFFFF) + length - 1).alias("bytes"))
    frequent = written_once(sizes.where(F.col("bytes") > SHARD_BYTES).select("anchor"), "frequent")
    counted = np.array([row["anchor"] for row in frequent.collect()], np.int64)
    if len(counted):
        chosen = chosen.join(sent_whole_if_small(frequent), "anchor", "left_anti")
    total = chosen.agg(F.sum(F.col("place").bitwiseAND(0xFFFF) + length)).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    chosen = chosen.groupBy("id", "node").agg(F.collect_list(F.struct("anchor", "around", "place", "times")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for text, cuts, node in zip(*batch.columns, strict=True):
                if node.as_py() in seen:  # rows without id may have the same key
                    continue
                seen.add(node.as_py())
                data, cuts = text.as_py().encode(), cuts.values.flatten()
                places = cuts[2].to_numpy()
                pieces = [data[p >> 16 : (p >> 16) + (p & 0xFFFF) + length - 1] for p in places.tolist()]
                yield pa.RecordBatch.from_arrays([cuts[0], cuts[1], cuts[3], pa.array(places & 0xFFFF), pa.array(pieces, pa.binary())], ["anchor", "around", "times", "count", "bytes"])

    pieces = texts.join(chosen, ["id", "node"]).select("text", "cuts", "node").mapInArrow(cut, "anchor long, around long, times long, count long, bytes binary")
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    masks = pieces.groupBy("shard").applyInPandas(lambda shard: _sorted_shard(length, shard), "anchor long, around long, mask binary")
    runs = repeated.join(masks, ["anchor", "around"]).select("id", "node", "place", "mask")
    if len(counted):
        runs = runs.unionByName(_counted_runs(texts, counted, length))
    return runs.groupBy("id", "node").agg(F.collect_list(F.struct("place", "mask")).alias("runs"))


def _covered(size: int, runs: list[dict], length: int) -> np.ndarray:
    """Bytes of a text that lie in a repeated string."""
    starts = np.zeros(size + 1, np.int64)
    for run in runs:
        first, count = run["place"] >> 16, run["place"] & 0xFFFF
        starts[first : first + count] = np.unpackbits(np.frombuffer(run["mask"], np.uint8), count=count)
    change = starts.copy()
    change[length:] -= starts[:-length]
    return np.cumsum(change)[:size] > 0


def remove_repeats(documents: DataFrame, length: int = LENGTH, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The given columns with ``n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without those in repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the column, in the same text or another; no string reaches
    across texts, and all are judged on the input. ``n_spans`` counts the
    removed runs. NULL and empty texts have no bytes. Of several rows with the
    same text of ``length`` bytes or more, nothing is left.
    """
    node = F.xxhash64("text")
    key = [F.coalesce(F.col("doc_id").cast("long"), node).alias("id"), node.alias("node")]  # never NULL, so that joins keep every row
    texts = documents.select(*key, "text")
    runs = repeated_runs(texts, length)
    copied = texts.groupBy("node").count().where("count > 1").select("node", F.lit(True).alias("copied"))
    where = texts.select("id", "node").distinct().join(copied, "node", "left").join(runs, ["id", "node"], "left").where("copied OR runs IS NOT NULL")
    rows = documents.select(*key, F.col("text").alias("_text"), F.struct(*columns).alias("row")).join(where, ["id", "node"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copied_text, found in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if copied_text.as_py() and len(data) >= length:
                    gone = np.ones(len(data), bool)
                else:
                    gone = _covered(len(data), found.as_py() or [], length) if found.is_valid else np.zeros(len(data), bool)
                borders = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                out.append((len(data), int(gone.sum()), borders, data[~gone].tobytes()))
            sizes, removed, spans, kept = map(list, zip(*out, strict=True)) if out else ([], [], [], [])
            numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = rows.select("row", "_text", "copied", "runs")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(remove, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all repeated strings of 200 bytes takes from each document, and a digest of what is left."""
    rows = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
