"""Phrases whose words occur together more often than apart, by prefix-free parsing.

The corpus is cut into overlapping chunks wherever a window of words hashes to
a trigger, so equal passages give equal chunks wherever they stand. The chunks
form a dictionary with the number of times each occurs in the parse. Phrases
are counted in the dictionary alone, weighted by those numbers. Chunks overlap
by one word less than the longest phrase, and a phrase belongs to the chunk in
which it starts before the overlap, so each occurrence counts once.

A phrase can only be frequent if its words and word pairs are. A first pass
over the dictionary marks frequent words and pairs in a bitmap of constant
size, and the second pass counts only phrases made of marked ones. The bitmap
has no false negatives, so it saves work and never changes a count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.shingles import mixed
from registrar.operators.ordering import assign_ids
from registrar.sources.scratch import sent_whole_if_small, written_once

#: Phrases never cross one of these; one symbol stands for all of them.
BREAKS, BREAK = b".,;:!?\n\x0b\x0c\r", b"."
_ONE_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
_ANY_BREAK = re.compile("[.,;:!?\n\x0b\x0c\r]")
#: One window in so many ends a chunk.
CHUNK_SYMBOLS = 32
#: Characters that are parsed together; longer texts are cut at a break.
PART_CHARS = 4_000_000
#: Frequent words and pairs are marked in 2^26 bits.
BITMAP_BITS = 26


def symbols(text: str) -> list[bytes]:
    """Words with A-Z in lower case, and a break symbol where phrases end."""
    return text.encode().lower().translate(_ONE_BREAK).replace(BREAK, b" . ").split()


def text_parts(text: str | None) -> Iterator[str]:
    """The text, cut at breaks if it is very long."""
    text, start = text or "", 0
    while len(text) - start > PART_CHARS and (cut := _ANY_BREAK.search(text, start + PART_CHARS)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def in_portions(rows: Iterator[tuple], size: int = PART_CHARS) -> Iterator[list[tuple]]:
    """Rows in lists of about ``size`` characters; the text comes last in each row."""
    portion, held = [], 0
    for row in rows:
        portion.append(row)
        held += len(row[-1])
        if held >= size:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def encoded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """For each word its number and its 64-bit hash, and how many numbers there are."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    ids = coded.indices.to_numpy().astype(np.int64)
    return ids, pd.util.hash_array(distinct, categorize=False)[ids], len(distinct)


def chunked(texts: list[str], overlap: int) -> tuple[list[bytes], np.ndarray]:
    """The overlapping chunks of all texts, and the number of the text that each comes from."""
    parsed = [symbols(text) + [BREAK] * overlap for text in texts]
    lengths = np.array([len(words) for words in parsed])
    words = [word for text in parsed for word in text]
    _, hashes, _ = encoded(words)
    window = np.zeros(len(words), np.uint64)
    for i in range(overlap):
        window[: len(words) - i] = mixed(window[: len(words) - i] + hashes[i:])
    cut = window % np.uint64(CHUNK_SYMBOLS) == 0
    ends = np.cumsum(lengths)
    first = np.zeros(len(words) + 1, bool)
    first[np.concatenate(([0], ends))] = True
    for i in range(1, overlap + 1):  # the breaks added to a text only end its last chunk
        cut[ends - i] = False
    starts = np.flatnonzero(first[:-1] | cut)
    following = np.append(starts[1:], len(words))
    stops = np.where(first[following], following, following + overlap)
    owners = np.searchsorted(ends, starts, side="right")
    full = stops - starts > overlap
    return [b" ".join(words[a:b]) for a, b in zip(starts[full].tolist(), stops[full].tolist(), strict=True)], owners[full]


def parse(documents: DataFrame, overlap: int) -> DataFrame:
    """The dictionary: each distinct chunk of a language with the times it occurs (``lang, chunk, times``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, part) for batch in batches for lang, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) for part in text_parts(text))
        for portion in in_portions(rows):
            chunks, owners = chunked([text for _, text in portion], overlap)
            langs = pa.array([lang for lang, _ in portion], pa.string()).take(pa.array(owners))
            yield pa.RecordBatch.from_arrays([langs, pa.array(chunks, pa.binary())], ["lang", "chunk"])

    texts = documents.select(F.coalesce("lang", F.lit("und")), "text").where("text <> ''")
    return texts.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class ParsedChunks:
    """Words of some chunks in a row, with hashes of each word and of each pair of neighbours."""

    def __init__(self, rows: list[tuple[str, int, bytes]], overlap: int):
        split = [chunk.split() for *_, chunk in rows]
        lengths = np.array([len(words) for words in split])
        self.words = [word for words in split for word in words]
        self.ids, hashes, self.distinct = encoded(self.words)
        self.langs, self.names = pd.factorize(np.array([lang for lang, *_ in rows], dtype=object))
        self.langs = np.repeat(self.langs, lengths)
        self.times = np.repeat(np.array([times for _, times, _ in rows], np.int64), lengths)
        is_word = np.array([word != BREAK for word in self.words])
        self.starts = is_word.copy()
        ends = np.cumsum(lengths)
        for i in range(1, overlap + 1):
            self.starts[ends - i] = False
        self.word_hash = mixed(hashes + pd.util.hash_array(np.array(self.names, dtype=object), categorize=False)[self.langs])
        self.pair_hash = mixed(self.word_hash * np.uint64(3) + np.append(self.word_hash[1:], np.uint64(0)))
        self.paired = is_word & np.append(is_word[1:], False)

    def hash_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words and pairs that start here, with their counts."""
        pairs = self.starts & self.paired
        found, distinct = pd.factorize(np.concatenate((self.word_hash[self.starts], self.pair_hash[pairs])))
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, found, np.concatenate((self.times[self.starts], self.times[pairs])))
        return distinct.view(np.int64), counts

    def phrase_counts(self, marked: np.ndarray, max_words: int) -> Iterator[tuple[str, bytes, int, int]]:
        """Language, phrase, its words and count, for phrases of marked words and pairs; all words count under ''."""

        def is_marked(hashes: np.ndarray) -> np.ndarray:
            return (marked[hashes >> np.uint64(70 - BITMAP_BITS)] >> (hashes >> np.uint64(64 - BITMAP_BITS) & np.uint64(63))) & np.uint64(1) == 1

        every = np.zeros(len(self.names), np.int64)
        np.add.at(every, self.langs[self.starts], self.times[self.starts])
        yield from ((lang, b"", 0, n) for lang, n in zip(self.names, every.tolist(), strict=True))
        linked = self.paired & is_marked(self.pair_hash)
        at = np.flatnonzero(self.starts & is_marked(self.word_hash))
        phrase = self.langs[at]
        for size in range(1, max_words + 1):
            if size > 1:
                on = linked[at + size - 2]
                at, phrase = at[on], phrase[on]
            phrase, distinct = pd.factorize(phrase * self.distinct + self.ids[at + size - 1])
            counts, example = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
            np.add.at(counts, phrase, self.times[at])
            example[phrase] = at
            for i, n in zip(example.tolist(), counts.tolist(), strict=True):
                yield self.names[self.langs[i]], b" ".join(self.words[i : i + size]), size, n


def chunk_portions(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[ParsedChunks]:
    rows = (row for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns), strict=True))
    return (ParsedChunks(portion, overlap) for portion in in_portions(rows))


def frequent_marks(dictionary: DataFrame, overlap: int, min_count: int) -> np.ndarray:
    """The bitmap of words and pairs that may occur ``min_count`` times, as 2^20 64-bit numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in chunk_portions(batches, overlap):
            yield pa.RecordBatch.from_arrays([*map(pa.array, chunks.hash_counts())], ["hash", "n"])

    counts = dictionary.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.shiftrightunsigned("hash", 70 - BITMAP_BITS)
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS).bitwiseAND(63).cast("int")
    packed = counts.groupBy(place.alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    found = packed.toArrow()  # 2^20 rows at most
    marked = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    marked[found["place"].to_numpy()] = found["bits"].to_numpy()
    return marked.view(np.uint64)


def phrase_counts(documents: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in a language.

    Columns ``lang, phrase, words, n``. The phrase '' of 0 words counts all words of a language.
    """
    overlap = max_words - 1
    dictionary = written_once(parse(documents, overlap), "chunks").select("lang", "times", "chunk")
    marked = documents.sparkSession.sparkContext.broadcast(frequent_marks(dictionary, overlap, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in chunk_portions(batches, overlap):
            columns = zip(*chunks.phrase_counts(marked.value, max_words), strict=True)
            kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang", "phrase", "words", "n"])

    found = dictionary.mapInArrow(count, "lang string, phrase binary, words int, n long")
    sums = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return sums.where((F.col("n") >= min_count) | (F.col("words") == 0))


def collocations(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50
) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts belong together.

    Columns ``lang, rank, phrase, a, l, r, n, score``: the phrase's occurrences,
    those of the two parts at its weakest cut (the first of several), all
    words of the language, and the score ``floor(1000000 a a / (l r))``. Phrases
    have 2 to ``max_words`` words, A-Z count as lower case, and none crosses
    ``. , ; : ! ?`` or a line break. A phrase is left out if a longer one that
    holds it occurs in at least ``absorbed_percent`` of its places. Equal scores
    rank by occurrences, then by phrase in byte order. NULL texts are empty, a
    NULL language is ``und``, repeated rows count each, and other columns are
    ignored. Counts are exact up to 10^15.
    """
    counts = written_once(phrase_counts(documents, max_words, min_count), "phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr("1000000 * cast(a AS decimal(15)) * cast(a AS decimal(15)) div (cast(l AS decimal(15)) * cast(r AS decimal(15)))"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    sizes = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = sizes.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inside = inside.select("lang", F.array_join(F.slice(words, F.col("i"), F.col("size")), " ").alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    # Ranks come from one distributed sort, so no language has to fit into a task.
    kept = written_once(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "collocations")
    placed = assign_ids(kept, [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], F.lit(0), "place")
    before = placed.groupBy("lang").agg((F.min("place") - 1).alias("before"))
    before = before.join(counts.where("words = 0").select("lang", "n"), "lang")
    ranked = placed.join(sent_whole_if_small(written_once(before, "languages")), "lang").withColumn("rank", F.col("place") - F.col("before"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
