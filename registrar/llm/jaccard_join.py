"""Near-duplicate texts by an exact join in the metric space of the Jaccard distance.

The distance says how many shingles two near sets can have apart: a set of n
shingles lacks at most ``budget`` of those of a set near it. Three steps use
that bound, and none of them loses a link:

1. A set with more shingles of its own than its budget is near no other. Most
   texts of a corpus end here, whatever common passages they hold. Long sets
   are compared by parts of a few shingles each, which takes fewer rows.
2. The others go to the regions of their rarest shared shingles, as many as
   the budget asks for, so that two near sets meet in one of them at least.
   Regions with sets in common form a cell.
3. A small cell is joined in one task. A large one is split: members become
   pivots, all slices of the cell measure their distances to them, and it goes
   on with pivots from outside the largest group found until none are left.
   Copies of one text join that group at once, so few rounds are needed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.shingles import mixed, shingle_set
from registrar.sources.scratch import sent_whole_if_small, written_once

#: Smaller sets have every shingle as a part of its own.
CUT_FROM = 150
#: Shingles that one task holds at a time; cells with more are split.
CELL_SHINGLES = 2_000_000
#: Pivots of a large cell in each round.
PIVOTS = 64
#: Turns in which parts are counted, each a share of the hashes, so that a task holds few at a time.
TURNS = 4
#: Hashes that a task gathers, 2 MB, before it hands them on.
BATCH_HASHES = 1 << 18


@functools.cache
def _filling(percent: int) -> float:
    """How many shingles a part may hold on average so that a quarter more than D parts are not empty, 0 if less than one."""
    most = 0.0
    while 1 - math.exp(-most - 0.05) > 1.25 * (most + 0.05) * (100 - percent) / percent:
        most += 0.05
    return min(most, 3.0) if most > 1 else 0.0  # larger parts would hide a set's own shingles


def _class(size: int, percent: int) -> tuple[int, int]:
    """The smallest size that is cut like ``size``, and the number of parts; (0, 0): every shingle is a part of its own."""
    filling = _filling(percent)
    if size < CUT_FROM or not filling:
        return 0, 0
    least = CUT_FROM
    while size >= least * 3 // 2:
        least = least * 3 // 2
    return least, math.ceil(least * 1.5 / filling)


def set_parts(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """How many parts of a set may be missing from one near it, and the hashes of all its parts.

    Sets whose sizes fall into neighbouring classes are cut differently, so a
    set is also cut like the smallest one that can be near it. Parts hold few
    enough shingles that more of them than may differ are not empty (short of a
    chance below 1e-9).
    """
    size, cuts = len(shingles), []
    for least, parts in sorted({_class(size, percent), _class(-(-percent * size // 100), percent)}, reverse=True):
        if not parts:
            cuts.append(((100 - percent) * size // 100, shingles >> np.uint64(16)))
            continue
        part = mixed(shingles) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sums = np.add.reduceat(mixed(shingles[order] + np.uint64(least)), starts)
        cuts.append(((100 - percent) * size // percent, mixed(sums + part[starts]) >> np.uint64(16)))
    return cuts


def join_cell(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of a cell's sets the smallest index reachable by links, exactly.

    Each set in turn is the pivot. Only sets that share one of its rarest
    shingles can be near it, and those already linked to it need no look.
    """
    sizes = np.array([len(x) for x in sets])
    budget = (100 - percent) * sizes // 100  # shingles of a set that a linked one may lack
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    while True:  # a set with more shingles of its own than that has no link; without it others may have none
        order = np.argsort(tokens)
        ranked = tokens[order]
        number = np.cumsum(np.concatenate(([False], ranked[1:] != ranked[:-1])), dtype=np.int32)
        tokens = np.empty(len(order), np.int32)
        tokens[order] = number
        del order, ranked, number
        counts = np.bincount(tokens)
        shared = counts[tokens] > 1
        private = sizes - np.bincount(owner[shared], minlength=len(sets))
        kept = shared & (private <= budget)[owner]
        done = np.count_nonzero(kept) == len(tokens)
        tokens, owner = tokens[kept], owner[kept]
        if done or not len(tokens):
            break
    if not len(tokens):
        return np.arange(len(sets))
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))  # rare first
    tokens = rank[tokens]
    tokens = tokens[np.lexsort((tokens, owner))]
    lengths = np.bincount(owner, minlength=len(sets))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    rare = np.arange(len(tokens)) - starts[owner] <= (budget - private)[owner]
    by_token = np.flatnonzero(rare)[np.argsort(tokens[rare], kind="stable")]
    members, at = owner[by_token], np.searchsorted(tokens[by_token], np.arange(len(rank) + 1))
    component, marked = np.arange(len(sets)), np.zeros(len(rank), bool)
    for pivot in np.unique(owner).tolist():
        own = tokens[starts[pivot] : starts[pivot + 1]]
        prefix = own[: budget[pivot] - private[pivot] + 1]
        near = np.unique(np.concatenate([members[at[t] : at[t + 1]] for t in prefix]))
        size = sizes[pivot]
        fits = (component[near] != component[pivot]) & (near > pivot) & (100 * np.minimum(sizes[near], size) >= percent * np.maximum(sizes[near], size))
        near = near[fits]
        if not len(near):
            continue
        marked[own] = True
        ends = np.cumsum(lengths[near])
        places = np.arange(ends[-1]) + np.repeat(starts[near] - ends + lengths[near], lengths[near])
        common = np.add.reduceat(marked[tokens[places]].astype(np.int64), ends - lengths[near])
        marked[own] = False
        linked = near[100 * common >= percent * (sizes[near] + size - common)]
        if len(linked):
            joined = np.unique(np.append(component[linked], component[pivot]))
            component[np.isin(component, joined)] = joined[0]
    return component


def _set_id(shingles: np.ndarray) -> int:
    """An even number that equal sets share; the odd one after it stands for the set's second cut."""
    return int(mixed(np.add.reduce(mixed(shingles), keepdims=True)).view(np.int64)[0]) & -2


def _hashed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, n_shingles, node, cuts``: equal sets have the same node, NULL without words; cuts stand once a task for each node."""

    kind = pa.list_(pa.struct([("cut", pa.int64()), ("budget", pa.int64()), ("parts", pa.list_(pa.int64()))]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            start, held, sizes, nodes, cuts = 0, 0, [], [], []
            for i, text in enumerate(batch.column(1)):
                shingles = shingle_set(text.as_py(), words)
                node = _set_id(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(node)
                new = node is not None and node not in seen
                cuts.append([{"cut": node + n, "budget": budget, "parts": parts.view(np.int64)} for n, (budget, parts) in enumerate(set_parts(shingles, percent))] if new else None)
                held += len(shingles) if new else 0
                seen.add(node)
                if held > BATCH_HASHES or i + 1 == batch.num_rows:
                    ids = batch.column(0).slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(cuts, kind)], ["id", "n_shingles", "node", "cuts"])
                    start, held, sizes, nodes, cuts = i + 1, 0, [], [], []

    return texts.mapInArrow(cut, "id long, n_shingles long, node long, cuts array<struct<cut: long, budget: long, parts: array<long>>>")


def _own_parts(cuts: DataFrame) -> DataFrame:
    """``cut, own``: how many parts no other cut has; cuts without any are left out."""
    counted = []
    for turn in range(TURNS):
        parts = cuts.select("cut", F.explode("parts").alias("part")).where(F.pmod("part", F.lit(TURNS)) == turn)
        users = parts.groupBy("part").agg(F.min("cut").alias("cut"), F.max("cut").alias("last"))
        counted.append(written_once(users.where("cut = last").groupBy("cut").agg(F.count("*").alias("own")), "own-parts"))
    return functools.reduce(DataFrame.unionByName, counted).groupBy("cut").agg(F.sum("own").alias("own"))


def _cells(rows: DataFrame) -> DataFrame:
    """``node, component`` for the sets that may have a near one; sets of different components are not near."""
    cuts = rows.where("cuts IS NOT NULL").select(F.inline("cuts"))
    open_cuts = cuts.select("cut", "budget").join(_own_parts(cuts), "cut", "left").where("own IS NULL OR own <= budget")
    open_cuts = written_once(open_cuts.select("cut").distinct(), "open-sets")
    parts = cuts.join(sent_whole_if_small(open_cuts), "cut", "left_semi").dropDuplicates(["cut"])
    parts = written_once(parts.select("cut", "budget", F.size("parts").alias("size"), F.explode("parts").alias("part")), "open-parts")
    shared = parts.groupBy("part").agg(F.count("*").alias("uses")).where("uses > 1")
    of_set = Window.partitionBy("cut")
    ranked = parts.join(shared, "part").withColumn("shared", F.count("*").over(of_set)).withColumn("nth", F.row_number().over(of_set.orderBy("uses", "part")))
    regions = written_once(ranked.where("nth <= budget - (size - shared) + 1").select("part", F.expr("cut & -2").alias("node")), "regions")
    first = regions.groupBy("part").agg(F.min("node").alias("first"))
    return connected_components(regions.join(first, "part").select(F.col("node").alias("a"), F.col("first").alias("b")))


def _compare(percent: int, slice_: pa.Table, pivots: pa.Table) -> pa.Table:
    """Links of a slice's sets to the pivots: each set with its first near pivot, and that one with the others."""
    links = set()
    if slice_.num_rows and pivots.num_rows:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in slice_["shingles"]]
        sizes = np.array([len(x) for x in sets])
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts, members = np.cumsum(sizes) - sizes, slice_["member"].to_pylist()
        near: list[list[int]] = [[] for _ in sets]
        for pivot, packed in sorted(zip(pivots["member"].to_pylist(), pivots["shingles"], strict=True), key=lambda x: x[0]):
            own = np.frombuffer(packed.as_buffer(), np.uint64)
            common = np.add.reduceat(np.isin(known, own)[place].astype(np.int64), starts)
            for i in np.flatnonzero(100 * common >= percent * (sizes + len(own) - common)).tolist():
                near[i].append(pivot)
        links = {(x, found[0]) for member, found in zip(members, near, strict=True) if found for x in (member, *found[1:])}
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _join_large_cells(sets: DataFrame, slices: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for cells ``cell, member, shingles`` that no task could hold; ``slices`` has their ``cell`` and ``slices``."""
    sets = sets.join(slices, "cell").withColumn("slice", F.pmod(F.xxhash64("member"), "slices"))
    roots, links, used = sets.select("cell", "member", F.col("member").alias("root")), None, None
    while True:
        largest = roots.groupBy("cell", "root").count().groupBy("cell").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
        rest = roots.join(largest, "cell").where("root <> largest")
        rest = rest if used is None else rest.join(used, "member", "left_anti")
        nth = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("member")))
        chosen = rest.select("cell", "member", nth.alias("nth")).where(F.col("nth") <= PIVOTS).select("member")
        pivots = written_once(sets.join(chosen, "member").select("cell", "slices", "member", "shingles"), "pivots")
        if pivots.isEmpty():
            return roots.select(F.col("member").alias("node"), "root")
        used = pivots.select("member") if used is None else used.unionByName(pivots.select("member"))
        sent = pivots.select("cell", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "member", "shingles")
        found = sets.select("cell", "slice", "member", "shingles").groupBy("cell", "slice").cogroup(sent.groupBy("cell", "slice"))
        found = written_once(found.applyInArrow(lambda a, b: _compare(percent, a, b), "a long, b long"), "pivot-links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links).withColumnRenamed("node", "member")
        roots = written_once(sets.select("cell", "member").join(groups, "member", "left").select("cell", "member", F.coalesce("component", "member").alias("root")), "roots")


def jaccard_components(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", cell_shingles: int = CELL_SHINGLES
) -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` for every row.

    A text's set holds its distinct shingles of ``words`` lower-case words (a
    shorter text is one shingle). Two texts link when their intersection is at
    least ``percent`` of their union; the component is the smallest id that
    links lead to. NULL texts and texts without words have an empty set and
    link with nothing. Equal sets are joined as one, however many rows have
    them; other columns are ignored. ``cell_shingles`` bounds what one task
    holds and changes no result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = written_once(_hashed(texts, words, percent), "shingle-sets")
    firsts = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    members = _cells(rows).join(firsts, "node").select("id", F.col("component").alias("cell"), F.col("node").alias("member"), "n_shingles")
    members = written_once(members, "cells")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, packed, same = 0, 0, [], []
            for i, (member, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                shingles = shingle_set(text.as_py(), words)
                same.append(len(shingles) > 0 and _set_id(shingles) == member)  # an id may have several texts
                packed.append(shingles.tobytes() if same[-1] else None)
                held += len(shingles)
                if held > BATCH_HASHES or i + 1 == batch.num_rows:
                    cells, members = (batch.column(c).slice(start, i + 1 - start) for c in (0, 1))
                    yield pa.RecordBatch.from_arrays([cells, members, pa.array(packed, pa.binary())], ["cell", "member", "shingles"]).filter(pa.array(same, pa.bool_()))
                    start, held, packed, same = i + 1, 0, [], []

    def join(cell: pa.Table) -> pa.Table:
        members, first = np.unique(cell["member"].to_numpy(), return_index=True)
        packed = cell["shingles"]
        found = join_cell([np.frombuffer(packed[i].as_buffer(), np.uint64) for i in first.tolist()], percent)
        return pa.table({"node": members, "root": members[found]})

    of_cells = texts.join(sent_whole_if_small(members), texts["id"].eqNullSafe(members["id"])).select("cell", "member", "text").mapInArrow(sets, "cell long, member long, shingles binary")
    slices = members.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / cell_shingles).alias("slices")).where("slices > 1")
    slices = written_once(slices, "large-cells")
    small = of_cells.join(slices, "cell", "left_anti").groupBy("cell").applyInArrow(join, "node long, root long")
    roots = written_once(small, "near-sets")
    if not slices.isEmpty():
        large = written_once(of_cells.join(slices, "cell", "left_semi").dropDuplicates(["member"]), "large-sets")
        roots = roots.unionByName(_join_large_cells(large, slices, percent))
    roots = firsts.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    lowest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    of_node = roots.join(lowest, "root").select("node", "component_id")
    return rows.join(of_node, "node", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles agree to 85 %."""
    return jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
