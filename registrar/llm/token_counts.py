"""Exact token counts of whole texts without moving any word between machines.

A tokenizer whose pre-tokens never cross white space gives a text as many
tokens as its white-space separated chunks get one by one. Chunks repeat a
great deal, so counts are looked up in two tiers: a broadcast table of the
chunks that are frequent in the corpus, then a cache that each Python worker
fills by asking the tokenizer itself.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.llm.text_files import read_text

#: A chunk is frequent when it makes up at least this share of all chunks, so at most 1 / share are broadcast.
FREQUENT_SHARE = 1 / 20_000
#: Chunks that a worker remembers before it starts its cache anew.
CACHE_SIZE = 400_000
#: str.split() also splits at these four separators, which are no white space to the tokenizer.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class ChunkLengths(dict):
    """Tokens of a chunk; what is not known yet is asked from the tokenizer and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, chunk: str) -> int:
        if len(self) > CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        length = self[chunk] = self.encoded(chunk)
        return length

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if _NOT_SPACE.search(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, text.split()))


def _plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _worker_lengths(definition: str, frequent: tuple[tuple[str, int], ...]) -> ChunkLengths:
    """One cache per Python worker, kept from task to task."""
    return ChunkLengths(_plain_tokenizer(definition), dict(frequent))


def frequent_chunks(texts: DataFrame, share: float = FREQUENT_SHARE) -> list[str]:
    """Chunks that make up at least ``share`` of all chunks of the one text column.

    Such a chunk reaches the share in at least one partition, so each task
    reports only its own frequent chunks; their number is bounded by
    ``1 / share`` per task and in the result.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                chunks = (text or "").split()
                total += len(chunks)
                seen.update(chunks)
                if len(seen) > 20 / share:  # rare so far: only the speed of later look-ups depends on it
                    seen = Counter({k: n for k, n in seen.items() if n >= share * total / 2})
        kept = [(k, n) for k, n in seen.items() if n >= share * total]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([k for k, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64()), "total": pa.array([0] * len(kept), pa.int64())})
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([None], pa.string()), "n": pa.array([0], pa.int64()), "total": pa.array([total], pa.int64())})

    reported = texts.mapInArrow(local, "chunk string, n long, total long").groupBy("chunk").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    reported = reported.persist()
    total = reported.agg(F.sum("total")).first()[0] or 0
    rows = reported.where(F.col("chunk").isNotNull() & (F.col("n") >= max(1, share * total))).select("chunk").collect()
    reported.unpersist()
    return [row[0] for row in rows]


def token_counts(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    ``tokenizer_json`` is the definition of a ``tokenizers`` tokenizer that
    drops white space between pre-tokens. Counts equal ``encode(text,
    add_special_tokens=False)``. A NULL or empty text has 0 bytes and 0
    tokens; repeated rows are each counted; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"))
    tokenizer = _plain_tokenizer(tokenizer_json)
    known = ChunkLengths(tokenizer, {})
    frequent = tuple((chunk, known.encoded(chunk)) for chunk in sorted(frequent_chunks(texts)))
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker_lengths(*shared.value)
        for batch in batches:
            counts = [lengths.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens per document under the lower-casing word tokenizer, and whether they exceed a context of ``limit``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_text(f"{folder}/word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
