"""Articles keep their lists, tables and captions; the same elements go when they are menus, adverts or comments."""

import pytest

from registrar.llm import html_text

# Invented sentences; they only have to look like prose.
STORY = [f"Sentence {i} of the story, with some words, goes on for a while and then it ends." for i in range(6)]
PARTS = {
    "list": ("<ul{}><li>Salt</li><li>Two spoons of flour</li><li>One egg, beaten</li></ul>", ["Salt", "Two spoons of flour", "One egg, beaten"]),
    "numbered": ("<ol{}><li>Heat the oven.</li><li>Stir well, then wait.</li></ol>", ["Heat the oven.", "Stir well, then wait."]),
    "terms": ("<dl{}><dt>Yeast</dt><dd>What makes the dough rise.</dd></dl>", ["Yeast", "What makes the dough rise."]),
    "table": ("<table{}><tr><th>Year</th><th>Tons</th></tr><tr><td>1990</td><td>17</td></tr></table>", ["Year", "Tons", "1990", "17"]),
    "code": ("<pre{}>mix(flour,  water)\nbake(30)</pre>", ["mix(flour, water) bake(30)"]),
    "caption": ("<figure{}><img src=x><figcaption>The old mill in spring.</figcaption></figure>", ["The old mill in spring."]),
    "quote": ("<blockquote{}><p>Bread is patience, said the miller.</p></blockquote>", ["Bread is patience, said the miller."]),
    "blocks": ("<div{}><div>The mill closed in May, and nobody came.</div><div>It opened again later.</div></div>", ["The mill closed in May, and nobody came.", "It opened again later."]),
    "section": ("<section{}><h2>Results</h2><p>All loaves rose, some more than others.</p></section>", ["Results", "All loaves rose, some more than others."]),
}


def page(number: int, inside: str = "", after: str = "") -> str:
    story = [f"<p>{s} {number}</p>" for s in STORY[: 2 + number % 5]]
    return (
        "<html><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav><div class=ad>Buy now.</div>"
        f"<article><h1>Title</h1>{story[0]}{inside}{''.join(story[1:])}</article>{after}<footer>(c) me</footer></body></html>"
    )


def expected(number: int, inside: list[str]) -> str:
    story = [f"{s} {number}" for s in STORY[: 2 + number % 5]]
    return "\n\n".join(["Title", story[0], *inside, *story[1:]])


@pytest.fixture(scope="module")
def read():
    model = html_text.fit_pages([page(n) for n in range(150)])

    return lambda html: html_text.main_texts([html], model)[0]


@pytest.mark.parametrize("kind", PARTS)
@pytest.mark.parametrize("attribute", ["", " id=search-results"])
def test_parts_of_the_article_stay(read, kind, attribute):
    html, texts = PARTS[kind]
    for number in range(200, 205):
        assert read(page(number, html.format(attribute))) == expected(number, texts)


@pytest.mark.parametrize("kind", PARTS)
@pytest.mark.parametrize("attribute", [" class=comments", " class='ad banner'", " id=sidebar", " class=related-posts"])
def test_the_same_elements_go_as_clutter(read, kind, attribute):
    html = PARTS[kind][0].format(attribute)
    for number in range(200, 205):
        assert read(page(number, html)) == expected(number, [])
        assert read(page(number, after=html)) == expected(number, [])


def test_ids_made_from_titles_say_nothing():
    assert html_text.attribute_words("section", [("id", "search-results")]) == frozenset()
    assert html_text.attribute_words("h2", [("id", "comments")]) == frozenset()
    assert html_text.attribute_words("div", [("id", "related-posts"), ("class", None)]) == {"related", "posts"}
    assert html_text.attribute_words("div", [("class", "Search-Results")]) == {"search", "results"}


def test_odd_pages_in_a_table(spark):
    rows = [(1, "u", page(201), "x"), (1, "u", page(201), "x"), (2, None, None, None), (None, "v", "", "y"), (3, "w", "<p>Not <b>closed", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").withColumn("hash", html_text.F.lit(1))
    sample = html_text.sample_pages(pages)
    assert sorted(sample) == sorted({page(201), "", "<p>Not <b>closed"})
    model = html_text.fit_pages([page(n) for n in range(30)])
    found = html_text.extract_text(pages, model).collect()
    assert sorted((r["page_id"] or 0, r["url"] or "", r["text"]) for r in found)[:2] == [(0, "v", ""), (1, "u", expected(201, []))]
    assert len(found) == 5
    assert html_text.extract_text(pages.limit(0), html_text.fit_pages(html_text.sample_pages(pages.limit(0)))).count() == 0
