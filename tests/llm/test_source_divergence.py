"""Divergence of sources against sums over all terms, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from registrar.llm import source_divergence


def by_hand(rows, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        everything = sum(groups.values(), Counter())

        def chances(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}

        own, general = {s: chances(c) for s, c in groups.items()}, chances(everything)
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in own.items() if other != source]
            typical = [(-((p[t] - general[t]) ** 2 // general[t]), t.encode()) for t in kept if groups[source][t] and p[t] > general[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return result


def made_up_rows():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abCéZß中", k=rng.randint(1, 3))) for _ in range(60)]
    rows = []
    for _ in range(250):
        source = rng.randint(0, 6)
        words = rng.choices(vocabulary[source * 4 : source * 4 + 35], k=rng.randint(1, 60))
        rows.append((rng.choice([" ", "-", ", ", "7", "\n"]).join(words), rng.choice(["aa", "bb", "", None]), f"s{source}" if source else None))
    odd = [(None, "aa", "silent"), ("", "cc", "s1"), ("123 !", "cc", "s2"), ("once", "dd", "s1"), ("x" * 4000, "aa", "s3"), ("a b " * 800, "bb", "s4")]
    return rows + rows[:40] + odd


@pytest.mark.parametrize(("min_documents", "top", "held"), [(3, 200, 500_000), (1, 5, 20)])
def test_divergence_equals_sums_by_hand(spark, monkeypatch, min_documents, top, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n long, term string")
    found = source_divergence.source_divergence(frame.repartition(5), min_documents, top).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(rows, min_documents, top))


def test_terms_with_equal_beginnings_share_nodes():
    tree = source_divergence.PatternTree()
    a, b, c = (0, 50, 10), (1, 30, 10), (2, 20, 10)
    for path, times in (([a, b], 3), ([a, b, c], 2), ([a, c], 1)):
        tree.insert(path, times)
    assert tree.nodes == [a, b, c, c]
    assert tree.terms == [6, 5, 2, 1]


def test_no_documents_give_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
