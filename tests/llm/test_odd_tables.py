"""Every corpus job on tables with more columns than it knows, under names that it uses itself, and on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm import (
    byte_bpe,
    collocations,
    curriculum,
    embedding_join,
    fingerprints,
    html_text,
    jaccard_join,
    language_id,
    quality,
    source_divergence,
    suffix_dedup,
    token_counts,
    url_filter,
)
from tests.llm.test_corpus_operators import DOCUMENTS, made_up_texts

JOBS = [
    jaccard_join.near_duplicate_documents,
    quality.document_quality,
    token_counts.document_token_counts,
    html_text.page_texts,
    suffix_dedup.documents_without_repeats,
    byte_bpe.document_token_ids,
    language_id.document_languages,
    embedding_join.duplicate_embeddings,
    curriculum.mixed_documents,
    fingerprints.document_fingerprints,
    collocations.corpus_collocations,
    source_divergence.corpus_source_divergence,
    url_filter.page_verdicts,
    corpus_pipeline.run,
]

#: Names of columns that the jobs make on their way or return.
NAMES = """_at _first _last _local _n _part _row _slice _source _sum _text _total _v a anchor around at b before bits bytes cell component
component_id copied copies count cuts digest embedding first grp held_out host html i id item j kept label last left level linked low mask n
n_bytes n_links n_shingles n_tokens nth node nodes of order other own p page_id parts path phrase pivots place position predicted quality rank
rejected rep row rule runs score shard shared size slice slot start starts string taken target term text times title total toxic url uses value
vec_id vector weight word words""".split()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same made-up tables: as they are, with further columns, and without rows."""
    top = tmp_path_factory.mktemp("tables")
    texts = made_up_texts()
    page = "<html><body><nav><a href=/>Home</a></nav><article><h1>News {}</h1><p>{}</p></article><footer>Terms</footer></body></html>"
    tables = {
        "documents": spark.createDataFrame([(i, text, [None, "aa", "bb"][i % 3], f"s{i % 4}", 0) for i, text in enumerate(texts)], DOCUMENTS),
        "labels": spark.createDataFrame([(i, i % 2, 0) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(i, f"https://a.org/{i}", page.format(i, text)) for i, text in enumerate(texts[:40])], "page_id long, url string, html string"),
        "embeddings": spark.createDataFrame([(i, [float(i % 5), 1.0, float(i % 3)], i % 2) for i in range(40)], "vec_id long, embedding array<float>, label int"),
    }
    for name, table in tables.items():
        more = [F.lit(f"{name} {extra}").alias(extra) for extra in NAMES if extra not in table.columns]
        for folder, rows in {"plain": table, "wide": table.select(*more, "*"), "empty": table.limit(0)}.items():
            rows.coalesce(2).write.parquet(f"{top}/{folder}/{name}.parquet")
    return top


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.split('.')[-1]}.{job.__name__}")
def test_further_columns_change_nothing_and_no_rows_give_none(spark, folders, job):
    plain, wide, empty = (job(spark, f"{folders}/{folder}") for folder in ("plain", "wide", "empty"))
    assert plain.columns == wide.columns == empty.columns
    found = Counter(map(str, plain.collect()))
    assert found and found == Counter(map(str, wide.collect()))
    assert empty.count() == 0
