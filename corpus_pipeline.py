"""From raw documents to token ids: five stages, each written before the next one reads it.

What a stage made on its way is deleted when the next one begins.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import byte_bpe, curriculum, jaccard_join, language_id, suffix_dedup
from registrar.sources.scratch import delete_tables, sent_whole_if_small, tables_made, written_once

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def after_written(stage: Stage) -> Stage:
    """The stage, which reads a written table and so no longer needs what the stage before it made on its way."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, _left_over)
        with tables_made() as made:
            found = stage(spark, docs, sf_dir)
        _left_over.extend(made)
        return found

    return run_stage


@after_written
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near one of the languages that the corpus is labelled with; others, and texts without letters, go.

    NULL and empty texts have no letters. Copies are judged alike, and each stays.
    """
    model = language_id.fit_languages(docs)
    return language_id.identify_languages(docs, model, COLUMNS).where("NOT rejected").select(*COLUMNS)


@after_written
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once.

    NULL texts and texts without words are near nothing and stay; of repeated rows one stays.
    """
    groups = jaccard_join.jaccard_components(docs)
    first = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    fates = groups.groupBy(F.col("doc_id").alias("of")).agg(F.count("*").alias("times"), first.alias("first"))
    fates = sent_whole_if_small(written_once(fates.where("times > 1 OR NOT first"), "copies"))
    docs = docs.select(*COLUMNS).join(fates, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    once = docs.where("times IS NULL").select(*COLUMNS)
    return once.unionByName(docs.where("times > 1 AND first").select(*COLUMNS).distinct())


@after_written
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the long passages that occur elsewhere; a character that was cut in two goes as well.

    Every row stays, also one whose text is NULL or left empty.
    """
    rows = suffix_dedup.remove_repeats(docs, columns=COLUMNS)
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@after_written
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks; one that is begun is taken whole.

    A NULL source is a source of its own. Equal positions follow doc_id.
    """
    schedule = curriculum.training_schedule(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max("positions").alias("positions"))
    due = docs.join(schedule, F.col("doc_id").eqNullSafe(F.col("of"))).select(*COLUMNS, F.explode("positions").alias("position"))
    return due.orderBy("position", "doc_id").select(*COLUMNS)


@after_written
def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each text's token ids, their number, and whether they decode to the text's very bytes; NULL texts have none."""
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    coded = byte_bpe.encode_and_decode(docs, byte_bpe.multilingual_ranks(), ("doc_id", "digest"))
    exact = F.sha2("decoded", 256) == F.col("digest")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        with tables_made() as output:
            docs = written_once(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        delete_tables(spark, before)
        before = output
    return STAGES[-1][1](spark, docs, sf_dir)
