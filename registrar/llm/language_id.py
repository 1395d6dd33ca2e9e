"""Language identification by the nearest centroid.

A text becomes a vector of its letter 1-, 2- and 3-grams, hashed to a fixed
width, weighted by TF-IDF and scaled to length 1. Each language is described
by several centroids, found by clustering its training vectors, since one
language is written in several manners. A text gets the language of the
centroid with the highest cosine. It is marked as rejected if that cosine is
lower than texts of the language have at this length, as measured on labelled
texts that the centroids compared were not learned from.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Width of the hashed n-gram vectors.
WIDTH = 4096
#: Labelled documents that centroids are learned from, shared evenly by the languages.
SAMPLE_ROWS = 2000
#: Texts sampled of each language at least, if it has them; with many languages the sample grows.
LANGUAGE_ROWS = 30
CENTROIDS = 4
#: A text whose distance (1 - cosine) from every centroid is larger is of no learned language, whatever its length.
MAX_DISTANCE = 0.95
#: Numbers of letters at which each language's own cosines are measured; between them, limits are interpolated.
LENGTHS = 2 ** np.arange(2, 11)
#: A text is rejected this many standard deviations below the mean of its language's own cosines.
DEVIATIONS = 4
#: Measured texts that a language needs for limits of its own; others get the lowest limits of any language.
MEASURED_TEXTS = 8
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter 1- to 3-grams of the whole text; None if it has no letter.

    Other characters count as word borders, which are part of the grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    codes = np.where(_letters()[codes], codes, 0)
    if not codes.any():
        return None
    padded = np.concatenate(([0], codes, [0])).astype(np.uint64)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    keep = b > 0  # grams around a letter
    a, b, c = a[keep], b[keep], c[keep]
    mixed = np.concatenate((b * 2654435761, (a * 40503 + b) * 2246822519 + 1, ((a * 40503 + b) * 40503 + c) * 3266489917 + 2))
    return np.bincount(((mixed >> np.uint64(11)) % WIDTH).astype(np.int64), minlength=WIDTH)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class CentroidModel:
    languages: tuple[str, ...]
    centroids: np.ndarray  # languages x centroids each, WIDTH
    idf: np.ndarray
    limits: np.ndarray  # lowest cosine of each language's own texts, languages x LENGTHS

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid (0 to 1), and whether the text is rejected."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids @ _unit(np.log1p(counts) * self.idf)
        best = int(near.argmax())
        score = float(min(1.0, max(0.0, near[best])))
        limit = np.interp(np.log2(counts.sum() / 3), np.log2(LENGTHS), self.limits[best])  # each letter is in three grams
        return self.languages[best], score, bool(score < max(limit, 1 - MAX_DISTANCE))


def _clustered(rows: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Centroids of unit vectors by k-means on the sphere."""
    rng = np.random.default_rng(seed)
    centers = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(12):
        nearest = (rows @ centers.T).argmax(1)
        centers = _unit(np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else centers[i] for i in range(len(centers))]))
    return centers


def _own_limits(units: np.ndarray, starts: list[str], idf: np.ndarray, centroids: int) -> np.ndarray | None:
    """The lowest cosines to expect of a language's texts at each of LENGTHS; None if there are too few texts to tell.

    Every third text is held against centroids of the others, whole and cut
    down to each length.
    """
    held = np.arange(len(units)) % 3 == 0
    if held.sum() < MEASURED_TEXTS:
        return None
    centers = _clustered(units[~held], centroids)
    found = [[] for _ in LENGTHS]
    for i in np.flatnonzero(held):
        for at, size in enumerate(LENGTHS):
            counts = gram_counts(starts[i][:size])
            if counts is not None and len(starts[i]) >= size and 2 * counts.sum() >= 3 * size:  # at least half of it letters
                found[at].append(float((centers @ _unit(np.log1p(counts) * idf)).max()))
        if len(starts[i]) >= LENGTHS[-1]:
            found[-1].append(float((centers @ units[i]).max()))
    limits = [np.mean(x) - DEVIATIONS * np.std(x) if len(x) >= MEASURED_TEXTS else None for x in found]
    known = [i for i, limit in enumerate(limits) if limit is not None]
    return np.interp(np.arange(len(LENGTHS)), known, [limits[i] for i in known]) if known else None


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> CentroidModel:
    """Learn from ``text`` and ``lang``; rows where either is NULL are ignored.

    About ``sample_rows`` documents are used, chosen by a hash of the text, as
    many of each language; more if there are so many languages that each would
    have fewer than ``LANGUAGE_ROWS``. Without any labelled row the model knows no
    language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    distinct = labelled.select("lang", F.xxhash64("text")).distinct()  # as the sample has each text once
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return CentroidModel((), np.zeros((0, WIDTH)), np.ones(WIDTH), np.zeros((0, len(LENGTHS))))
    each = max(LANGUAGE_ROWS, sample_rows / len(sizes))
    shares = labelled.sparkSession.createDataFrame([(lang, min(1.0, each / n)) for lang, n in sizes.items()], "lang string, share double")
    chance = F.shiftrightunsigned(F.xxhash64("text", F.lit("sample")), 11) / float(1 << 53)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [gram_counts(text.as_py()) for text in batch.column(1)]
            vectors = pa.array([None if c is None else np.log1p(c).astype("<f4").tobytes() for c in counts], pa.binary())
            starts = pa.array([text.as_py()[: LENGTHS[-1]] for text in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors, starts], ["lang", "vector", "start"])

    rows = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text").distinct().mapInArrow(sampled, "lang string, vector binary, start string").where("vector IS NOT NULL").collect()
    rows.sort(key=lambda row: (row["lang"], row["vector"], row["start"]))
    if not rows:
        return CentroidModel((), np.zeros((0, WIDTH)), np.ones(WIDTH), np.zeros((0, len(LENGTHS))))
    langs = np.array([row["lang"] for row in rows])
    weights = np.stack([np.frombuffer(row["vector"], "<f4") for row in rows])
    starts = np.array([row["start"] for row in rows], object)
    del rows
    idf = (np.log((1 + len(langs)) / (1 + np.count_nonzero(weights, axis=0))) + 1).astype(np.float32)
    weights *= idf
    units = _unit(weights)
    groups = {lang: _clustered(units[langs == lang], centroids) for lang in sorted(set(langs.tolist()))}
    limits = {lang: _own_limits(units[langs == lang], starts[langs == lang], idf, centroids) for lang in groups}
    measured = [x for x in limits.values() if x is not None]
    lowest = np.min(measured, axis=0) if measured else np.zeros(len(LENGTHS))
    each = [lowest if limits[lang] is None else limits[lang] for lang, group in groups.items() for _ in group]
    return CentroidModel(tuple(lang for lang, group in groups.items() for _ in group), np.concatenate(list(groups.values())), idf, np.stack(each))


def identify_languages(documents: DataFrame, model: CentroidModel, columns: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The given columns with ``lang_pred``, ``score`` and ``rejected`` for each row's whole text.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected.
    Ties go to the first language by name. Repeated rows get equal results;
    no other column of the input is read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(0)]
            langs, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                [*columns, "lang_pred", "score", "rejected"],
            )

    rows = documents.select(F.col(text_column).alias("_text"), *columns)
    kinds = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in rows.schema.fields[1:])
    return rows.mapInArrow(predict, f"{kinds}lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~F.coalesce(held_out, F.lit(False))))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )
