"""What the quality model learns from, on made-up texts: shouted ones stand in for bad documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from registrar.llm import quality


def labelled_texts(count: int) -> list[tuple[str, int]]:
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 120))) + "." for _ in range(count)]
    return [(text.upper() if i % 3 == 0 else text, int(i % 3 > 0)) for i, text in enumerate(texts)]


def test_a_text_with_many_copies_leaves_the_others_in_the_sample(spark):
    frame = spark.createDataFrame(labelled_texts(240), "text string, quality int")
    copies = spark.range(300_000).select(F.lit("one and the same text").alias("text"), F.lit(1).alias("quality"))
    model = quality.fit_quality(frame.unionByName(copies), sample_rows=400)
    documents = spark.createDataFrame([(i, text, label) for i, (text, label) in enumerate(labelled_texts(60))], "doc_id long, text string, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(documents, model).collect()}
    assert sum((scores[i] >= 0.5) == label for i, (_, label) in enumerate(labelled_texts(60))) >= 57


@pytest.mark.parametrize("rows", [0, 300])
def test_documents_held_out_are_not_learned_from(spark, tmp_path, monkeypatch, rows):
    texts = labelled_texts(rows)
    documents = spark.createDataFrame([(i, text, 7) for i, (text, _) in enumerate(texts)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, label, 0) for i, (_, label) in enumerate(texts)], "doc_id long, quality int, toxic int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    learned = []
    fit = quality.fit_attention
    monkeypatch.setattr(quality, "fit_attention", lambda texts, labels: learned.extend(texts) or fit(texts, labels))
    found = quality.document_quality(spark, str(tmp_path)).collect()
    held_out = {texts[r["doc_id"]][0] for r in found if r["held_out"]}
    assert len(found) == rows
    assert not held_out & set(learned)
    assert bool(held_out) == bool(rows) == bool(learned)
    right = [(r["score"] >= 0.5) == texts[r["doc_id"]][1] for r in found if r["held_out"]]
    assert sum(right) >= 0.9 * len(right)


def test_draws_made_before_the_labels_are_joined_give_the_same_model(spark):
    from registrar.llm import quality

    # Made-up texts and labels; one text is NULL.
    texts = spark.createDataFrame([(i, None if i == 7 else f"text {i} " * (i % 5 + 1)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    before = quality.fit_quality(quality._with_draws(texts).join(labels, "doc_id"), 20)
    after = quality.fit_quality(texts.join(labels, "doc_id").select("text", "quality"), 20)
    assert all((before.weights[k] == after.weights[k]).all() for k in after.weights)
