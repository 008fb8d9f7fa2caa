"""Test main text extraction on synthetic sites with known article text."""

import random

import pytest

from fareband.llm.extraction import infer_templates, extract_main_text
from fareband.llm.markup import Page
from fareband.llm.page_template import Template, split_page
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import rows_of

MENU = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
LEGAL = "Published by the Example Society, which answers for nothing."

# (page template, reader comment template) per site. Only the first two use semantic tags or class names throughout.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{advert}</aside></article><section id=comments>{comments}</section></main><footer>{legal}</footer>",
        "<article class=comment><p>{text}</p></article>",
    ),
    "classes": (
        "<div class='page has-sidebar'><div class=cookie-banner>{legal}</div><div class=post><h1>{title}</h1>{body}"
        "<div class=adSlot>{advert}</div><form>Name <input></form></div><div class=sidebar>{menu}</div>{comments}",
        "<div class=comment-item>{text}</div>",
    ),
    "opaque": (
        "<div class=k>{menu}<p>{advert}</p></div><div class=m><div class=q><h1>{title}</h1>{body}<p>{legal}</p></div>"
        "<div class=z><h3>Your views</h3>{comments}</div></div>",
        "<div class=y><p>{text}</p><div class=w>Reply</div></div>",
    ),
    "bare": (
        "<div>{menu}{advert}</div><div><h1>{title}</h1>{body}</div><div>{legal} {advert}</div>",
        "",
    ),
    "table": (
        "<table><tr><td>{menu}<p>{advert}<td><h1>{title}</h1>{body}<td>{advert}</table><p>{legal}",
        "",
    ),
    "title-apart": (
        "<div class=t><h1>{title}</h1></div><div class=u>{body}</div><div class=v>{advert}</div><div>{legal}</div>",
        "",
    ),
    "post-header": (
        "<div id=header><h1>{advert}</h1></div><x-app><div class=post><div class=post-header><h1>{title}</h1></div>"
        "<div class=text>{body}</div></div><div class=r>{advert}</div></x-app>",
        "",
    ),
    "flat": ("{menu}<h1>{title}</h1>{body}<hr><p>{legal}</p>", ""),
    "comments-within": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{body}<h3>Your views</h3>{comments}</div>",
        "<div class=c><p>{text}</p><div class=d>Reply</div></div>",
    ),
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    page_template, comment_template = LAYOUTS[layout]
    title = random_text(rng, 5)
    paragraphs = [
        random_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))
    ]
    html = page_template.format(
        menu=MENU,
        legal=LEGAL,
        title=title,
        advert=random_text(rng, 8),
        body="".join(
            f"<p>{paragraph}{rng.choice(['</p>', ''])}" for paragraph in paragraphs
        ),
        comments="".join(
            comment_template.format(text=random_text(rng, 30))
            for _ in range(rng.randint(0, 8))
        ),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        " ".join([title, *paragraphs]),
    )


def make_pages_df(spark, rows):
    return create_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def alone(html: str) -> str:
    return " ".join(block.text for block in split_page(Page(html), Template(None))[0])


@pytest.fixture(scope="module")
def sites(spark) -> dict[str, tuple[list[str], list[str]]]:
    """Return the extracted and expected articles for 30 pages per layout, 10 of them duplicates of one page."""
    rng = random.Random(4)
    pages = [(name, *generate_page(rng, name)) for name in LAYOUTS for _ in range(20)]
    pages += [page for page in pages[::20] for _ in range(10)]
    rows = [
        (page_id, f"https://{name}.example.org/{page_id}", html)
        for page_id, (name, html, _) in enumerate(pages)
    ]
    results = {name: ([], []) for name in LAYOUTS}
    extracted = rows_of(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text")
    )
    for (_, text), (name, _, article) in zip(extracted, pages):
        results[name][0].append(text)
        results[name][1].append(article)
    return results


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_articles_without_boilerplate(sites, layout):
    extracted, expected = sites[layout]
    assert len(extracted) == 30 and extracted == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;lt;b &#x263A;&nbsp;\n c<b>d</b><br>e<p>1 < 2 > 0",
            "a&lt;b ☺ cd e 1 < 2 > 0",
        ),
        (
            '<script>var t="</p>"</script><!-- <p>no --><STYLE>p{}</STYLE><p title="a>b">yes</i></div>',
            "yes",
        ),
        (
            "<form><main><p>wrapped <span hidden>no</span>in a form</main></form>",
            "wrapped in a form",
        ),
        (
            "<article><h1>T</h1><ul><li><a href=x>link</a><li>item</ul><table><tr><td>1<td>2</table>",
            "T link item 1 2",
        ),
        (
            "<form><div><h1>T</h1><p>lead<div class=x>a longer body</div></div></form>",
            "T lead a longer body",
        ),
        (
            "<div class=x><h1>T</h1><p>lead</div><div class=y><p>a longer body</div>",
            "T lead a longer body",
        ),
        (
            "<script src='x'/><h2 id=social-life>Life</h2><pre><span class=comment># x</span></pre>",
            "Life # x",
        ),
        (
            "<div class=x><h1>T</h1>Hi</div><div class=y><div class=z>a long comment</div></div>",
            "T Hi",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<nav>only a menu</nav>", ""),
        ("plain text", "plain text"),
        pytest.param(f"&#{'9' * 5000}; &#xD800;", "\ufffd \ufffd", id="no characters"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert alone(html) == text


def test_rejects_out_of_order_or_interleaved_classes():
    classes = [(1, 9, [10, 11, 12]), (2, 5, [20, 21])]
    template = Template(
        {"class_id": class_id, "n_pages": n, "tokens": tokens, "sizes": tokens}
        for class_id, n, tokens in classes
    )
    assert template.nest([10, 99, 20, 98, 21, 20, 21, 11, 97, 12]) == (
        {1: (1, 0), 3: (2, 0), 8: (1, 1)},
        set(),
    )
    assert template.nest([10, 20, 11, 21, 12])[1] == {2}
    assert template.nest([10, 21, 20, 11, 12])[1] == {2}


@pytest.mark.usefixtures("as_if_huge")
def test_article_on_near_duplicate_pages_is_not_treated_as_template(spark, rng):
    article = random_text(rng, 80)
    adverts = [random_text(rng, 5) for _ in range(8)]
    page_template = f"<div class=ad>{{}}</div><article><p>{article}</article>"
    rows = [
        (page_id, "//a.example", page_template.format(advert))
        for page_id, advert in enumerate(adverts)
    ]
    extracted_df = extract_main_text(make_pages_df(spark, rows)).select(
        "page_id", "text", "other_slots.text"
    )
    assert rows_of(extracted_df) == [
        (page_id, article, [advert]) for page_id, advert in enumerate(adverts)
    ]


def test_edge_case_rows_and_conflicting_columns(spark, rng):
    paragraphs = [random_text(rng, 20) for _ in range(10_000)]
    rows = [
        (1, None, "<p>no host"),
        (2, "not a url", None),
        (None, "", ""),
        *[(3, "http://a", "<p>twice")] * 2,
    ]
    pages_df = make_pages_df(spark, [*rows, (4, "http://a", "<p>".join(paragraphs))])
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "host", "classes")
    )
    assert rows_of(extracted_df.select("page_id", "text")) == [
        (None, ""),
        (1, "no host"),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, " ".join(paragraphs)),
    ]


def test_empty_table(spark):
    assert (
        extract_main_text(make_pages_df(spark, [])).isEmpty()
        and infer_templates(make_pages_df(spark, [])).frame.isEmpty()
    )
