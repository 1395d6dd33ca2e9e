"""Collocations against counts taken word by word, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from registrar.llm import collocations


def by_hand(rows, max_words, min_count, top, absorbed):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    found = []
    for (lang, *words), a in candidates.items():
        cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        longer = [b for (other, *more), b in candidates.items() if other == lang and len(more) > len(words) and f" {' '.join(words)} " in f" {' '.join(more)} "]
        if not any(100 * b >= absorbed * a for b in longer):
            found.append((lang, -score, -a, " ".join(words), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found, key=lambda x: (x[0], x[1], x[2], x[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase, -a, left, right, totals[lang], -score))
    return result


def made_up_rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcDéZ\x1c", k=rng.randint(1, 3))) for _ in range(25)]
    marks = [" "] * 12 + [". ", ",", "\n", "\t", "  ", "!?"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(1, 150))) for _ in range(150)]
    rows = [(rng.choice(["aa", "bb", "und", None]), text) for text in texts]
    odd = [("aa", None), ("aa", ""), ("bb", " . "), ("bb", "one"), ("aa", "a a a a " * 90), (None, "same words here, " * 40), ("cc", "x y"), ("aa", "q" * 5000)]
    return rows + rows[:30] + odd * 2


@pytest.mark.parametrize(("max_words", "min_count", "top", "part"), [(3, 10, 2000, 4_000_000), (3, 2, 40, 50), (4, 3, 500, 300), (2, 4, 2000, 300)])
def test_collocations_equal_counts_by_hand(spark, monkeypatch, max_words, min_count, top, part):
    monkeypatch.setattr(collocations, "PART_CHARS", part)
    rows = made_up_rows()
    frame = spark.createDataFrame([(text, lang, 1, "x") for lang, text in rows], "text string, lang string, n long, phrase string")
    found = collocations.collocations(frame.repartition(5), max_words, min_count, top).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(rows, max_words, min_count, top, 50))


def test_copies_share_their_chunks():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(2000)]
    chunks, owners = collocations.chunked([" ".join(words), "other start " + " ".join(words[300:])], 2)
    first, second = ({c for c, o in zip(chunks, owners, strict=True) if o == i} for i in (0, 1))
    assert len(second - first) <= 2
    assert len(first) > 30


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
