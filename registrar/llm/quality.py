"""Document quality by attention over passages.

Only whole documents are labelled, though often a few passages decide. Each
passage is encoded on its own; gated attention, learned from the document
labels, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a passage.
PASSAGE = 512
#: Labelled documents that are learned from at most, about; they are chosen by a hash of the text.
SAMPLE_ROWS = 6000
#: Bytes of text that go to the driver for learning.
SAMPLE_BYTES = 64 << 20
#: Kinds of bytes: lower case, upper case, digits, space, line ends, sentence marks, other marks by group, beyond ASCII.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:'\"?-", "!", "|", "*#%&$@", "<>{}[]()=+/\\_~^`")
_KIND = np.full(256, len(KINDS), np.int64)
for _i, _chars in enumerate(KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
FEATURES = len(KINDS) + 5


def passage_features(text: str | None) -> np.ndarray:
    """A row per passage of the whole text; an empty text is one empty passage."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-len(data) // PASSAGE))
    sizes = np.minimum(PASSAGE, len(data) - PASSAGE * np.arange(count)).astype(float)
    at = np.arange(len(data)) // PASSAGE
    kinds = np.bincount(at * (len(KINDS) + 1) + _KIND[data], minlength=count * (len(KINDS) + 1)).reshape(count, -1)
    shares = kinds / np.maximum(sizes, 1)[:, None]
    padded = np.concatenate((data, np.zeros(count * PASSAGE + 8 - len(data), np.uint8))).astype(np.uint64)
    grams = np.zeros(count * PASSAGE, np.uint64)
    for i in range(8):
        grams = grams << np.uint64(8) | padded[i : i + len(grams)]
    grams = np.sort(grams.reshape(count, PASSAGE), axis=1)
    distinct = np.minimum((grams[:, 1:] != grams[:, :-1]).sum(1) + 1, np.maximum(sizes, 1)) / np.maximum(sizes, 1)
    letters = shares[:, 0] + shares[:, 1]
    return np.column_stack((shares, distinct, shares[:, 1] / np.maximum(letters, 1e-9), letters / np.maximum(shares[:, 3], 0.02) / 10, np.log1p(sizes) / 6))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``code, shift``; attention ``gate, open, weigh``; score ``out, bias``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with what led to them."""
        w = self.weights
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["code"] + w["shift"])
        t, s = np.tanh(h @ w["gate"]), _sigmoid(h @ w["open"])
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = (t * s) @ w["weigh"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[of])
        a /= np.add.reduceat(a, starts)[of]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "of": of, "a": a, "z": z, "score": _sigmoid(z @ w["out"] + w["bias"])}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(passages, starts)
        x, h, t, s, a, of = (f[k] for k in ("x", "h", "t", "s", "a", "of"))
        d_score = (f["score"] - labels) / len(labels)
        d_z = np.outer(d_score, w["out"])[of]
        d_a = (h * d_z).sum(1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, starts)[of])
        d_t = np.outer(d_e, w["weigh"]) * s * (1 - t * t)
        d_s = np.outer(d_e, w["weigh"]) * t * s * (1 - s)
        d_h = (a[:, None] * d_z + d_t @ w["gate"].T + d_s @ w["open"].T) * (1 - h * h)
        return {"code": x.T @ d_h, "shift": d_h.sum(0), "gate": h.T @ d_t, "open": h.T @ d_s, "weigh": (t * s).T @ d_e, "out": f["z"].T @ d_score, "bias": d_score.sum(keepdims=True)}


def fit_attention(texts: list[str], labels: np.ndarray, width: int = 16, steps: int = 400, seed: int = 5) -> AttentionModel:
    """Gradient descent with momentum scaled by recent gradients, over all given documents at once."""
    rows = [passage_features(text) for text in texts]
    starts, passages = np.cumsum([0, *map(len, rows[:-1])]), np.concatenate(rows)
    rng = np.random.default_rng(seed)
    shapes = {"code": (FEATURES, width), "shift": (width,), "gate": (width, width), "open": (width, width), "weigh": (width,), "out": (width,), "bias": (1,)}
    weights = {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()}
    model = AttentionModel(passages.mean(0), passages.std(0) + 1e-3, weights)
    first, second = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(passages, starts, labels).items():
            g = g + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] -= 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def _with_draws(documents: DataFrame) -> DataFrame:
    """Add what the sample is drawn by: a hash of the text, its bytes and its chance, so that counting moves no text."""
    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    chance = F.shiftrightunsigned(F.xxhash64("text", F.lit("sample")), 11) / float(1 << 53)
    return documents.select("*", F.xxhash64("text").alias("_of"), F.octet_length("text").alias("_bytes"), chance.alias("_chance"))


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AttentionModel | None:
    """Learn from ``text`` and ``quality`` (0 or 1); rows without a label are ignored. None if no row has one.

    Each label gives half of the sample, drawn from its distinct texts, so that
    copies crowd nothing out. The driver receives some ``SAMPLE_BYTES`` at most,
    and texts of over a hundredth of that are not learned from.
    """
    labelled = labelled if "_chance" in labelled.columns else _with_draws(labelled)
    labelled = labelled.where("quality IS NOT NULL").withColumn("quality", F.col("quality").cast("double")).where(F.col("_bytes") <= SAMPLE_BYTES // 100)
    texts = labelled.groupBy("quality", "_of").agg(F.first("_bytes").cast("long").alias("bytes"))
    share, most = F.lit(0.0), 0.0
    for row in texts.groupBy("quality").agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes")).collect():  # one row per label
        part = min(sample_rows / 2 / row["texts"], SAMPLE_BYTES / 2 / max(1, row["bytes"]))
        share, most = F.when(F.col("quality") == row["quality"], part).otherwise(share), max(most, part)
    # The first condition needs no label, so other texts are left out before they are joined with theirs.
    drawn = labelled.where(F.col("_chance") < most).where(F.col("_chance") < share)
    rows = sorted((row["text"], row["quality"]) for row in drawn.select("text", "quality").distinct().collect())
    return fit_attention([text for text, _ in rows], np.array([label for _, label in rows])) if rows else None


def score_quality(documents: DataFrame, model: AttentionModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of each row's whole text.

    NULL texts count as empty and get the score of an empty passage. Equal texts
    get equal scores, repeated rows are each scored, no other column is read.
    Without a model every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [0.5] * batch.num_rows
            if shared.value is not None:
                scores = [float(shared.value.forward(passage_features(text.as_py()), np.zeros(1, int))["score"][0]) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_column, "score"])

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(_with_draws(documents.where(~held_out)).join(labels, "doc_id"))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
