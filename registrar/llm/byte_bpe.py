"""Byte-level BPE encoding and decoding of whole texts.

Merging pairs by rank takes a number of passes that grows with the piece.
Here an Aho-Corasick automaton, with each byte as a Latin-1 character, finds
the longest vocabulary entry at a place, and a backtracking scan keeps an entry only if it can stand beside the
one before it: if merging the bytes of both gives just these two tokens. A
sequence whose neighbours all fit is the one that merging produces, so ids
are the same and each byte is visited a bounded number of times.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.text_files import read_bytes

#: How a text falls into pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters with the Unicode property White_Space.
_SPACE = "\x09-\x0d\x20\x85\xa0  -     　"
#: No piece reaches from a word into the white space after it, so whole words with their space can be remembered.
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words with at most a space before them that are one piece under the pattern, as most are.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Entries that a worker remembers, of words and of neighbouring tokens, before it starts anew; words stay for one more turn.
CACHE_SIZE = 200_000
#: Bytes of output that a task gathers before it hands them on.
BATCH_BYTES = 8 << 20


class BytePairCoder(dict):
    """Encodes and decodes with one vocabulary; as a dictionary it holds the packed ids of words seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        #: Words of the turn before. Those still in use come back from here, so frequent words are encoded once.
        self.older: dict[str, bytes] = {}
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for entry, rank in ranks.items():
            self.automaton.add_word(entry.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = {rank: len(entry) for entry, rank in ranks.items()}
        self.reach = max(self.sizes.values())
        #: For each start of an entry the longest entry within it.
        self.paths: dict[str, int] = {}
        for entry in sorted(ranks):
            for n in range(1, len(entry) + 1):
                if entry[:n].decode("latin-1") not in self.paths:
                    self.paths[entry[:n].decode("latin-1")] = ranks[entry[:n]] if entry[:n] in ranks else self.paths[entry[: n - 1].decode("latin-1")]
        self.choices: dict[int, int] = {}
        self.edges: tuple[dict[int, list[int]], dict[int, list[int]]] = ({}, {})
        self.prefixes: dict[int, int] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, None for a single byte."""
        parts = [self.ranks[self.entries[token][i : i + 1]] for i in range(len(self.entries[token]))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(self.entries[a] + self.entries[b], token), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[i : i + 2] = [rank]
        return tuple(parts) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[int]:
        """The tokens that lie at the token's first (0) or last (1) byte while it is merged, from that byte to the whole."""
        known = self.edges[side].get(token)
        if known is None:
            halves = self.halves(token)
            known = self.edges[side][token] = [*(self.edge(halves[side], side) if halves else []), token]
        return known

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives the two tokens again.

        A token's rank is also the time of its merge. The two stay apart if no
        merge across their border comes before the next merge on either side.
        """
        return self._apart(self.edge(left, 1), self.edge(right, 0))

    def _apart(self, before: list[int], after: list[int]) -> bool:
        i, j, never = 0, 0, len(self.ranks) << 1
        while True:
            across = self.ranks.get(self.entries[before[i]] + self.entries[after[j]], never)
            next_left = before[i + 1] if i + 1 < len(before) else never
            next_right = after[j + 1] if j + 1 < len(after) else never
            if across < next_left and across <= next_right and across != never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def prefix(self, token: int) -> int:
        """The longest entry that starts the token and is shorter than it, -1 if there is none."""
        if token not in self.prefixes:
            entry = self.entries[token]
            self.prefixes[token] = next((self.ranks[entry[:n]] for n in range(len(entry) - 1, 0, -1) if entry[:n] in self.ranks), -1)
        return self.prefixes[token]

    def fitting(self, last: int, token: int) -> int:
        """The token or its longest prefix that can stand after the last one, -1 if none can."""
        key = last << 32 | token
        found = self.choices.get(key)
        if found is None:
            if len(self.choices) > CACHE_SIZE:
                self.choices.clear()
            found = token
            while found >= 0 and not self.fit(last, found):
                found = self.prefix(found)
            self.choices[key] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, end, reach, sizes = piece.decode("latin-1"), len(piece), self.reach, self.sizes
        follow, paths, choices = self.automaton.longest_prefix, self.paths, self.choices
        tokens: list[int] = []
        dead_ends: set[int] = set()
        at, last = 0, -1
        while at < end:
            ahead = text[at : at + reach]
            token = paths[ahead[: follow(ahead)]]
            if last >= 0:
                known = choices.get(last << 32 | token)
                token = self.fitting(last, token) if known is None else known
            while dead_ends and token >= 0 and at + sizes[token] in dead_ends:
                token = self.prefix(token)
                if token >= 0 and last >= 0:
                    token = self.fitting(last, token)
            if token >= 0:
                tokens.append(token)
                at += sizes[token]
                last = token
            else:  # nothing can start here: take the last token back and try a shorter one
                dead_ends.add(at)
                at -= sizes[tokens.pop()]
                last = tokens[-1] if tokens else -1
        return tokens

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            pieces = (word,) if _LETTERS.fullmatch(word) else self.pattern.findall(word)
            if len(pieces) > 1:
                packed = b"".join(map(self.__getitem__, pieces))
            else:
                ids = self.encode_piece(word.encode())
                packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) < 100:
            if len(self) >= CACHE_SIZE:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, _WORDS.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Entries and ranks of a rank file: base64 of the entry, a space, the rank."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, content.splitlines())}


@functools.lru_cache(maxsize=2)
def _worker_coder(content: bytes) -> BytePairCoder:
    """One coder per Python worker, kept from task to task."""
    return BytePairCoder(parse_ranks(content))


def _mapped(rows: DataFrame, rank_file: bytes, columns: list[str], source: str, steps: dict[str, str]) -> DataFrame:
    """The columns and one binary column per step, each made by a method of the coder from the one before, the first from the source."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)
    names = [*columns, *steps]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(shared.value)
        for batch in batches:
            start, size, done = 0, 0, [[] for _ in steps]
            for i, value in enumerate(batch.column(len(columns))):
                value = value.as_py()
                for out, method in zip(done, steps.values(), strict=True):
                    value = getattr(coder, method)(value)
                    out.append(value)
                    size += len(value)
                if size > BATCH_BYTES or i + 1 == batch.num_rows:
                    own = batch.slice(start, i + 1 - start).columns[: len(columns)]
                    yield pa.RecordBatch.from_arrays([*own, *[pa.array(out, pa.binary()) for out in done]], names)
                    start, size, done = i + 1, 0, [[] for _ in steps]

    rows = rows.select(*columns, F.col(source).alias("_source"))
    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:-1]]
    return rows.mapInArrow(code, ", ".join(kinds + [f"`{name}` binary" for name in steps]))


def encode_texts(documents: DataFrame, rank_file: bytes, columns: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The given columns and ``ids``: each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` is the content of a rank file. No special tokens are used;
    their strings are ordinary text. A NULL or empty text has no ids (an empty
    value, not NULL). Repeated rows are each encoded; other columns are ignored.
    """
    return _mapped(documents, rank_file, list(columns), text_column, {"ids": "encode"})


def decode_ids(encoded: DataFrame, rank_file: bytes, columns: tuple[str, ...] = ("doc_id",), ids_column: str = "ids") -> DataFrame:
    """The given columns and ``decoded``: the bytes that packed ids stand for. NULL ids decode to no bytes."""
    return _mapped(encoded, rank_file, list(columns), ids_column, {"decoded": "decode"})


def encode_and_decode(documents: DataFrame, rank_file: bytes, columns: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """``encode_texts`` and, from its ids, ``decode_ids`` in one pass over the documents."""
    return _mapped(documents, rank_file, list(columns), text_column, {"ids": "encode", "decoded": "decode"})


def round_trip_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the bytes that decoding gives."""
    return encode_and_decode(documents, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def multilingual_ranks(tokenizer_dir: str | None = None) -> bytes:
    return read_bytes(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids under the multilingual byte vocabulary, and of the decoded text."""
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), multilingual_ranks(tokenizer_dir))
