"""Document fingerprints by I-Match over randomised lexicon subsets.

Terms that nearly every document has say nothing about a text, so only terms
within a band of inverse document frequency count. Copies of a text count as one
document there, or the words of a text with many copies would leave. The lexicon is split at
random into subsets of several widths; each subset's hash covers the sorted,
distinct terms of the text that fall into it. Texts that share most terms
share many of these hashes. Narrow subsets tell long texts apart, wide ones
short texts.

Everything is Spark SQL: terms are hashed to a fixed number of slots, so the
lexicon is a bitmap of constant size whatever the corpus. Terms themselves are
counted, not slots, as the many rare terms of long texts would fill every slot;
a slot leaves the lexicon if one of its terms is common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.sources.scratch import sent_whole_if_small, written_once

#: Terms are told apart by this many bits of their hash.
SLOT_BITS = 18
#: Terms in a larger share of the distinct texts are no part of the lexicon; idf is at least -ln of it.
MAX_DOCUMENT_SHARE = 0.03
#: Subsets of each width, and how many widths there are; each width is a quarter of the one before.
SUBSETS, WIDTHS = 16, 6
SPACE = r"[\x20\x09-\x0D]+"


def _hashes(text: Column) -> Column:
    """Distinct hashes of the text's lower-case words."""
    return F.array_distinct(F.transform(F.split(F.lower(text), SPACE), lambda word: F.xxhash64(word)))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - SLOT_BITS).cast("int")


def _terms(text: Column) -> Column:
    """Distinct slots of the text's lower-case words."""
    return F.array_distinct(F.transform(F.split(F.lower(text), SPACE), lambda word: _slot(F.xxhash64(word))))


def lexicon(texts: DataFrame, max_share: float = MAX_DOCUMENT_SHARE) -> Column:
    """The slots of terms within the band over all distinct texts, as a constant array of 2^18 bits in 64-bit integers."""
    distinct = written_once(texts.groupBy(F.xxhash64("text").alias("_of")).agg(F.count("*").alias("_times")), "distinct-texts")
    copied = sent_whole_if_small(distinct.where("_times > 1"))
    # Each of n copies counts 1/n, so no text has to be moved to its copies; rounding gives back the whole number.
    parts = texts.join(copied, F.xxhash64("text") == F.col("_of"), "left").select("text", (1 / F.coalesce("_times", F.lit(1))).alias("part"))
    counts = parts.select(F.explode(_hashes(F.col("text"))).alias("term"), "part").groupBy("term").agg(F.round(F.sum("part")).alias("count"))
    common = counts.where(F.col("count") > max(1.0, max_share * distinct.count())).withColumn("slot", _slot(F.col("term")))
    packed = common.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits"))
    found = {row["place"]: row["bits"] for row in packed.collect()}  # at most 4096 rows
    kept = [~found.get(i, 0) for i in range(1 << (SLOT_BITS - 6))]
    return F.split(F.lit(",".join(map(str, kept))), ",").cast("array<bigint>")


def subset_borders() -> list[int]:
    """Where each subset begins among the slots, which the hash has put in random order, and where the last one ends."""
    width, borders = (1 << SLOT_BITS) * 0.75 / SUBSETS, [0.0]
    for _ in range(WIDTHS):
        borders += [borders[-1] + width * (i + 1) for i in range(SUBSETS)]
        width /= 4
    return [round(b) for b in borders]


def with_subset_hashes(rows: DataFrame, text: str, bits: Column, target: str) -> DataFrame:
    """Add ``target``: a 32-bit hash per lexicon subset, 0 where the text has no term of it."""

    def in_band(slot: Column) -> Column:
        return F.getbit(F.element_at(bits, F.shiftright(slot, 6) + 1), slot.bitwiseAND(63)) == 1

    borders = subset_borders()
    marks = F.split(F.lit(",".join(str(2 * b) for b in borders)), ",").cast("array<int>")
    terms = F.transform(F.filter(_terms(F.col(text)), in_band), lambda slot: slot * 2 + 1)
    # Borders are even and terms odd, so sorting them together puts each subset's terms between two borders.
    rows = rows.withColumn("_sorted", F.sort_array(F.concat(terms, marks)))
    places = F.transform("_sorted", lambda x, i: F.when(x % 2 == 0, i))
    rows = rows.withColumn("_at", F.filter(places, lambda i: i.isNotNull()))

    def subset_hash(k: Column) -> Column:
        start, end = F.get("_at", k), F.get("_at", k + 1)
        return F.when(end - start > 1, F.hash(F.slice("_sorted", start + 2, end - start - 1))).otherwise(0)

    return rows.withColumn(target, F.transform(F.sequence(F.lit(0), F.lit(len(borders) - 2)), subset_hash)).drop("_sorted", "_at")


def likeness(left: str, right: str) -> Column:
    """Share of equal hashes among the subsets that either text has terms of, 0 to 1.

    Taken at the narrowest width at which half of the subsets are in use: in
    wider ones nearly every text differs somewhere. Equal fingerprints give 1.
    """
    pairs = F.zip_with(left, right, lambda x, y: F.when((x != 0) | (y != 0), (x == y).cast("int")))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(WIDTHS - 1)),
        lambda w: F.filter(F.slice(pairs, w * SUBSETS + 1, SUBSETS), lambda p: p.isNotNull()),
    )
    fit = F.filter(shares, lambda used, w: F.size(used) >= F.when(w == 0, 1).otherwise(SUBSETS // 2))
    narrowest = F.element_at(fit, -1)
    result = F.when(F.size(fit) == 0, 0.0).otherwise(F.size(F.filter(narrowest, lambda p: p == 1)) / F.size(narrowest))
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(result)


def in_ranges(texts: DataFrame) -> DataFrame:
    """The rows by ranges of descending ``doc_id``, each range ending with a copy of the row that follows it.

    Adds ``_range`` and ``_copy``. Every row's successor is then in its own
    range, the first row of all being the successor of the last. There are as
    many copies as ranges, one for each shuffle partition at most.
    """
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5])).first()[0] or []
    cuts = F.split(F.lit(",".join(map(str, sorted(set(cuts)))) or None), ",").cast("array<bigint>")
    number = F.when(F.col("doc_id").isNull(), ranges).otherwise(F.coalesce(F.size(F.filter(cuts, lambda cut: cut >= F.col("doc_id"))), F.lit(0)))
    rows = texts.withColumn("_range", number)
    firsts = rows.groupBy("_range").agg(F.max("doc_id").alias("_first")).orderBy("_range").collect()
    before = [(firsts[i - 1]["_range"], row["_first"]) for i, row in enumerate(firsts)]
    before = texts.sparkSession.createDataFrame(before, "_range int, _first bigint")
    ties = Window.partitionBy("_range").orderBy(F.xxhash64("text"))
    copies = texts.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("_first"))).withColumn("_tie", F.row_number().over(ties))
    copies = copies.where("_tie = 1").select(*rows.columns, F.lit(1).alias("_copy"))
    return rows.withColumn("_copy", F.lit(0)).unionByName(copies)


def with_next(rows: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<c>`` to the rows of ``in_ranges``: the column of the row that follows."""
    inside = Window.partitionBy("_range").orderBy("_copy", F.col("doc_id").desc(), F.xxhash64("text"))
    rows = rows.select("*", *[F.lead(c).over(inside).alias(f"next_{c}") for c in carried])
    return rows.where("_copy = 0").drop("_range", "_copy")


def readable(hashes: str) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def edit_robustness(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, and how alike they are.

    The edited form has the last third of the text replaced by the beginning of
    the next document (by descending id, from the last to the first). Columns:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. NULL texts are treated as empty; their
    fingerprint is all zeros, and two such texts are fully alike. Repeated rows
    each give a row; other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(texts)
    rows = with_next(with_subset_hashes(in_ranges(texts), "text", bits, "hashes"), ["text", "hashes"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third))
    )
    rows = with_subset_hashes(rows, "edited", bits, "edited_hashes")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        readable("hashes").alias("fingerprint"),
        readable("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, held against an edited form and against the next document."""
    return edit_robustness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
