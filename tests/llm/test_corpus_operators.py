"""Corpus operators against brute force, the tokenizer libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from registrar.llm import byte_bpe, curriculum, embedding_join, fingerprints, html_text, jaccard_join, language_id, quality, suffix_dedup, token_counts
from registrar.llm.components import connected_components, local_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 3, words: int = 60) -> list[str | None]:
    """Invented words with copies, near copies, a shared passage, repeats, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 4 * words))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=words))
    edited = [re.sub(r"^\S+", "edited", text) for text in plain[:15]]
    shared = [f"{a} {passage} {b}" for a, b in zip(plain[20:30], plain[30:40], strict=True)]
    return [*plain, *plain[5:12], *edited, *shared, None, "", " \n\t ", "one", "one", "!!! 123 ...", "a b " * 300, "x" * 3000, "İstanbul <|endoftext|> ß\x1c中文"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = made_up_texts()
    rows = [(i, text, None if i % 9 == 0 else "ab"[i % 2], None if i % 13 == 0 else f"s{i % 4}", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


def texts_of(documents) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in documents.collect()}


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("words", "percent", "cell_shingles"), [(4, 85, 10**6), (5, 80, 10**6), (2, 50, 10**6), (5, 80, 100)])
def test_jaccard_components_equal_brute_force(documents, words, percent, cell_shingles):
    texts = texts_of(documents)
    sets = [shingles(texts[i], words) for i in range(len(texts))]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = local_components(pairs, len(sets))
    found = jaccard_join.jaccard_components(documents, words, percent, cell_shingles=cell_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def assert_removed_as_by_brute_force(documents):
    data = {i: (text or "").encode() for i, text in texts_of(documents).items()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    rows = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(documents).collect()}
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(rows[i]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(text), gone.sum())


def test_removed_bytes_equal_brute_force(documents):
    assert_removed_as_by_brute_force(documents)


def test_repeats_in_rows_without_id_are_removed(spark):
    rng = random.Random(8)
    passage, *around = ["".join(rng.choices("abcdefgh ", k=450)) for _ in range(7)]
    rows = [(i, f"{a}{n}{passage}{n}{a[::-1]}") for n, (i, a) in enumerate(zip([None, 1, None, 2, 3, None], around, strict=True))]
    found = suffix_dedup.remove_repeats(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).collect()
    copies = [r for r in found if not r["kept"]]
    assert [r["doc_id"] for r in copies] == [None, None]
    assert sorted(bytes(r["kept"]).decode() for r in found if r["kept"]) == sorted(f"{a}{n}{n}{a[::-1]}" for n, a in enumerate(around) if n)


def test_a_passage_in_many_documents_fits_the_shards(spark, monkeypatch):
    rng = random.Random(6)
    around = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(600)]
    passage = "".join(rng.choices("abcdefgh ", k=260))
    rows = [(i, f"{a}{passage}{b}") for i, (a, b) in enumerate(zip(around[::2], around[1::2], strict=True))]
    sort = suffix_dedup._sorted_shard

    def sort_small(length, shard):
        assert shard["bytes"].map(len).sum() <= 32000
        return sort(length, shard)

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 8000)
    monkeypatch.setattr(suffix_dedup, "_sorted_shard", sort_small)
    assert_removed_as_by_brute_force(spark.createDataFrame(rows, "doc_id long, text string"))


def test_byte_ids_equal_the_library_and_decode_to_the_text(documents):
    content = byte_bpe.multilingual_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    texts = texts_of(documents)
    for row in byte_bpe.encode_and_decode(documents, content).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_counts_equal_the_library(documents):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library, texts = Tokenizer.from_str(definition), texts_of(documents)
    for row in token_counts.token_counts(documents, definition).collect():
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)


def test_sources_reach_their_targets(documents):
    rows = curriculum.training_schedule(documents).collect()
    total = sum(r["size"] for r in rows)
    by_source = {r["source"]: [x for x in rows if x["source"] == r["source"]] for r in rows}
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in group)
    assert sorted(map(str, rows)) == sorted(map(str, curriculum.training_schedule(documents.repartition(2)).collect()))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:15] + 0.1 * rng.normal(size=(15, 8)), base[:10])).tolist()
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, vectors[0], None), (104, [], 0), (105, [1.0, None], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 3
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    component = local_components(zip(*np.nonzero(near), strict=True), len(vectors))
    expected = {i: (int(near[i].sum()) - 1, component[i]) for i in range(len(vectors))} | {i: (0, i) for i in range(100, 106)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_join.near_duplicates(frame).collect()} == expected


def test_fingerprints_follow_edits(documents):
    texts = {i: text or "" for i, text in texts_of(documents).items()}
    rows = {r["doc_id"]: r for r in fingerprints.edit_robustness(documents).collect()}
    for i, text in texts.items():
        third, following = len(text) // 3, texts[i - 1] if i else texts[max(texts)]
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
        assert all(rows[i]["fingerprint"] == rows[k]["fingerprint"] for k, other in texts.items() if other == text)
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1


def test_fingerprints_of_texts_with_many_copies(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(60)) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate([*texts, *texts[:1] * 30, *texts[1:2] * 30])]
    found = {r["doc_id"]: r for r in fingerprints.edit_robustness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len({found[i]["fingerprint"] for i in range(40)}) == 40
    assert found[70]["near_next"] < 0.5 < found[69]["near_next"] == 1
    assert all(r["near_edited"] > 0 and set(r["fingerprint"]) != {"0"} for r in found.values())


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(2)
    letters = {"xx": "abcde", "yy": "mnopq"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(frame.where("doc_id < 80"))
    assert all(r["lang_pred"] == ("xx", "yy")[r["doc_id"] % 2] for r in language_id.identify_languages(frame, model).collect())
    assert model.predict("123 ...") == model.predict(None) == ("und", 0.0, True)
    # Shouted text stands in for bad documents here.
    labelled = [(i, text.upper() if i % 3 == 0 else text, int(i % 3 > 0)) for i, text, _ in rows]
    scored = quality.fit_attention([text for _, text, _ in labelled[:90]], np.array([float(label) for *_, label in labelled[:90]]), steps=150)
    for _, text, label in labelled[90:]:
        assert (scored.forward(quality.passage_features(text), np.zeros(1, int))["score"][0] >= 0.5) == label


def test_a_language_with_many_copies_of_a_text_is_learned(spark):
    rng = random.Random(5)
    texts = {lang: [" ".join("".join(rng.choices(letters, k=5)) for _ in range(20)) for _ in range(40)] for lang, letters in (("xx", "abcde"), ("yy", "mnopq"))}
    rows = [(text, lang) for lang, group in texts.items() for text in group]
    frame = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(200_000).select(F.lit("mmmmm").alias("text"), F.lit("yy").alias("lang"))
    model = language_id.fit_languages(frame.unionByName(copies))
    assert all(model.predict(text)[0] == lang for text, lang in rows)


def test_all_of_many_languages_are_learned(spark):
    rng = random.Random(7)
    rows = [("".join(rng.choices("abcdefghijklmnopq ", k=80)), f"l{i % 12}") for i in range(60)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=40)
    assert set(model.languages) == {f"l{i}" for i in range(12)}


def test_texts_of_a_language_that_was_not_learned_are_rejected(spark):
    rng = random.Random(9)
    words = {lang: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(150)] for lang in ("xx", "yy", "zz")}
    texts = {lang: [" ".join(rng.choices(group, k=rng.randint(40, 300))) for _ in range(90)] for lang, group in words.items()}
    rows = [(text, lang) for lang in ("xx", "yy") for text in texts[lang][:60]]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.predict(text)[2] for text in texts["zz"])
    for lang in ("xx", "yy"):
        assert not any(model.predict(text)[2] for text in texts[lang][60:])
        assert not any(model.predict(" ".join(rng.choices(words[lang], k=k)))[2] for k in (3, 5, 8) for _ in range(30))


def test_main_text_leaves_out_other_page_parts():
    story = [f"Sentence {i} of the story, with some words, goes on for a while and then it ends." for i in range(5)]
    page = "<html><nav><ul><li><a href=x>Home</a></ul></nav><div class=ad>Buy now.</div><article><h1>Title &amp; more</h1>{}</article><footer>(c) me</footer></html>"
    pages = [page.format("".join(f"<p>{s} {n}</p>" for s in story[: 1 + n % 5])) for n in range(40)]
    model = html_text.fit_pages(pages[:30])
    for number in range(30, 40):
        nodes = html_text.in_order(html_text.parse_page(pages[number]))
        text = html_text.page_text(nodes, html_text.choose_nodes(nodes, model.margin(html_text.node_features(nodes))))
        assert text == "\n\n".join(["Title & more", *[f"{s} {number}" for s in story[: 1 + number % 5]]])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80), (None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {i: 0 for i in range(51)} | {80: 80, 90: 80}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, documents, empty):
    docs = documents.where("doc_id < 0") if empty else documents
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written_once(stage(spark, docs, ""), "test")
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == list(corpus_pipeline.COLUMNS)
    assert (docs.count() == 0) == empty
    assert docs.where("NOT exact").count() == 0
