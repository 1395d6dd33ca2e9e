"""Long texts have many rare words, which must not crowd each other out of the lexicon."""

import random

from registrar.llm import fingerprints


def test_long_texts_have_filled_and_different_fingerprints(spark):
    pick = random.Random(5)
    # Invented words from a large vocabulary, and a few that every text has.
    texts = [" ".join(["the", "of", "and", *(f"w{pick.randrange(10**7)}" for _ in range(15_000))]) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = fingerprints.edit_robustness(docs).collect()
    assert len({r["fingerprint"] for r in found}) == 150
    for row in found:
        hashes = [row["fingerprint"][i : i + 8] for i in range(0, len(row["fingerprint"]), 8)]
        assert sum(h != "0" * 8 for h in hashes) > 0.8 * len(hashes)
    # Narrow subsets hold one term or none, so two unrelated texts may share one of them by chance.
    assert sum(r["near_next"] for r in found) / len(found) < 0.05
    assert sum(r["near_edited"] > r["near_next"] for r in found) > 0.9 * len(found)
