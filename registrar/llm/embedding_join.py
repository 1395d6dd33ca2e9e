"""Near-duplicate vectors by an exact metric range join.

On vectors of length 1, a cosine of at least c is a Euclidean distance of at
most r = sqrt(2 - 2c). Pivots divide each label's vectors into cells, one
around each pivot. A vector can be within r of another cell only if it is
within r of the border between the two, which the triangle inequality bounds
from its distances to both pivots; it is copied into just those cells. Cells
then join on their own, large ones in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.components import connected_components, local_components
from registrar.sources.scratch import written_once

MIN_COSINE = 0.93
#: A label has a pivot for so many vectors, up to MAX_PIVOTS.
PIVOT_ROWS, MAX_PIVOTS = 2500, 64
#: Vectors on either side of one block of a cell's join.
BLOCK_ROWS = 4000


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(vectors: DataFrame, radius: float) -> DataFrame:
    """``grp, rep, copies, embedding, cell, home``: each vector in its own cell and those within its reach."""
    ranked = Window.partitionBy("grp").orderBy(F.xxhash64("rep"))
    sizes = vectors.groupBy("grp").count()
    chosen = vectors.join(sizes, "grp").where(F.pmod(F.xxhash64("rep"), F.greatest(F.lit(1), F.floor(F.col("count") / (4 * MAX_PIVOTS)))) == 0)
    chosen = chosen.withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= F.least(F.lit(MAX_PIVOTS), F.ceil(F.col("count") / PIVOT_ROWS)))
    pivots = chosen.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("nth", "embedding"))).alias("pivots"))  # at most MAX_PIVOTS each
    pivots = pivots.select("grp", F.col("pivots.embedding").alias("pivots"))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("grp"):
                centres = _units(pd.Series(list(rows["pivots"].iloc[0])))
                cosines = _units(rows["embedding"]) @ centres.T
                own = cosines.argmax(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[own]
                # (d(x,p)^2 - d(x,own)^2) / 2 d(p,own) is how far x is from the border towards p
                reach = cosines.max(1)[:, None] - cosines <= radius * apart + 1e-9
                at, cell = np.nonzero(reach)
                out = rows.drop(columns="pivots").iloc[at]
                yield out.assign(cell=cell.astype(np.int32), home=own[at] == cell)

    fields = "grp string, embedding array<double>, rep long, copies long, cell int, home boolean"
    return vectors.join(pivots, "grp").select("grp", "embedding", "rep", "copies", "pivots").mapInPandas(assign, fields)


def _join_block(min_cosine: float, block: pd.DataFrame) -> pd.DataFrame:
    left, right = block[block["left"]], block[~block["left"]]
    if left.empty or right.empty:
        return pd.DataFrame({"rep": [], "linked": [], "low": []}).astype("int64")
    linked = _units(left["embedding"]) @ _units(right["embedding"]).T >= min_cosine
    counts = linked @ right["copies"].to_numpy()
    reps = np.unique(np.concatenate((left["rep"], right["rep"])))
    a, b = np.nonzero(linked)
    pairs = zip(np.searchsorted(reps, left["rep"])[a], np.searchsorted(reps, right["rep"])[b], strict=True)
    lowest = reps[local_components(pairs, len(reps))]
    links = pd.Series(0, index=reps)
    links[left["rep"].to_numpy()] = counts
    return pd.DataFrame({"rep": reps, "linked": links.to_numpy(), "low": lowest})


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not NULL and their cosine, in
    double precision, is at least ``min_cosine``. ``n_links`` counts the other
    rows linked directly, equal vectors included; the component is the smallest
    id reachable by links. NULL or zero vectors, those with NULL or non-finite
    components, and those of another length link with nothing. Equal vectors
    are compared once, however many there are.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), numbers.alias("vector"))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("grp", F.when(valid, F.concat_ws(":", F.size("vector"), "label")))
    vectors = rows.where("grp IS NOT NULL").groupBy("grp", F.col("vector").alias("embedding")).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    vectors = written_once(vectors, "vectors")
    cells = written_once(_cells(vectors, math.sqrt(2 - 2 * min_cosine)), "cells")
    sizes = cells.groupBy("grp", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    cells = cells.join(sizes, ["grp", "cell"]).withColumn("own", F.pmod(F.xxhash64("rep"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = cells.where("home").select("*", F.lit(True).alias("left"), F.col("own").alias("i"), every.alias("j"))
    right = cells.select("*", F.lit(False).alias("left"), every.alias("i"), F.col("own").alias("j"))
    blocks = left.unionByName(right).select("grp", "cell", "i", "j", "left", "rep", "copies", "embedding")
    found = blocks.groupBy("grp", "cell", "i", "j").applyInPandas(lambda block: _join_block(min_cosine, block), "rep long, linked long, low long")
    found = written_once(found, "vector-links")
    links = found.groupBy("rep").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    results = vectors.join(links, "rep").join(groups, F.col("rep") == F.col("node"), "left")
    results = results.select("grp", F.col("embedding").alias("vector"), (F.col("linked") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(results, ["grp", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within each label."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
