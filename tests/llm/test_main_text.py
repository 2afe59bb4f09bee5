"""Test main text extraction on synthetic HTML pages with known article text."""

import html
import random
import re
from itertools import combinations

import pytest

from cohortgauge.llm import jobs, main_text
from cohortgauge.operators.frames import create_literal_df
from tests.llm import made_up

FIRST, SECOND, CHATTER = (
    " ".join(made_up.generate_text(n, 40 * n).split()) for n in (1, 2, 3)
)
MENU_HTML = "<ul>" + "<li><a href='/a>b'>Some section</a>" * 8 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_HTML_WITHOUT_H1 = ARTICLE_HTML.replace("h1", "h2")
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <aside>{CHATTER}</aside></main><footer>{CHATTER}</footer>""",
    "classes": f"""<div id=cookieNotice>{CHATTER}</div><div class="post">{ARTICLE_HTML}</div>
        <div class='user-comments'><article><p>{CHATTER}<p>{CHATTER}</article></div>""",
    "own header": f"""<div class=site-header><h1>Site</h1></div>
        {ARTICLE_HTML.replace("<h1>Title</h1>", "<h1 class=entry-header>Title</h1>")}""",
    "no hints": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights kept</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
    "wrapped": f"<body class=nav><form><div class=has-sidebar>{ARTICLE_HTML}<div class=sidebar>{FIRST}",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad">{CHATTER}
        </div><form><label>Mail</label></form><p hidden>{CHATTER}<p>{SECOND}<p>End.</article>""",
    "unmarked neighbours": f"""<div><p>{CHATTER}</div><main><article>{ARTICLE_HTML}</article>
        <section><p>{FIRST}</section></main><div><p>{CHATTER}</div>""",
    "qualified classes": f"""<div class="page withSidebar"><article class="has-comments tag-social">
        {ARTICLE_HTML_WITHOUT_H1}</article><div class="sidebar-with-tabs">{CHATTER}</div>""",
    "anchored heading": f"<article>{ARTICLE_HTML.replace('<h1>', '<h1 id=social-policy>')}</article>",
    "misnamed wrapper": f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML_WITHOUT_H1}</article></div>',
    "wrongly named wrapper": f'<nav>{MENU_HTML}</nav><div class="right-sidebar">{ARTICLE_HTML_WITHOUT_H1}</div>',
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article><footer>{FIRST}</footer>",
    "closing links": f"<article>{ARTICLE_HTML}<div class=related-posts><h3>More</h3>{MENU_HTML}</div>",
    "title apart": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML_WITHOUT_H1.replace('</h2>', '</h2><div><div>')}",
    "page-wide form": f'<p>Skip to the text</p><form id="f"><div>{ARTICLE_HTML_WITHOUT_H1}</div></form>',
    "long footer": f"<form><article>{ARTICLE_HTML}</article></form><footer>{CHATTER * 9}</footer>",
    "topical section": f"""<article><h1>Title</h1><p>{FIRST}<section id="related-work"><p>{SECOND}
        </section><div class=related>{CHATTER}</div><p>End.</article>""",
    "topical class": f'<div>{MENU_HTML}</div><article class="post topic-social-care">{ARTICLE_HTML_WITHOUT_H1}',
    "many comments": f"<div>{ARTICLE_HTML}</div><ol class=comment-list>{f'<li><p>{CHATTER}' * 20}</ol>",
    "players": f"<article>{ARTICLE_HTML}<video>Cannot play</video><noframes>{CHATTER}</noframes>",
    "scripts": f"""<HEAD><TITLE>{CHATTER}</TITLE><style>p > a {{}}</style></HEAD>
        <!-- <p>{CHATTER} --><SCRIPT>let a = "</p><p>{CHATTER}";</SCRIPT>
        {ARTICLE_HTML}<script>{CHATTER}""",
}


def extracted(page: str, weights: main_text.Weights = main_text.Weights()) -> str:
    return weights.main_text(page.encode())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extracted(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n b&amp;c &lt;p&gt; &#233;&#x41; &copy d < e</p>",
            "a b&c <p> éA © d < e",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>a</a><br>line<br> <br>next",
            "unbroken a line\n\nnext",
        ),
        ("<ul><li>one two<li>three four</ul></div></p>", "one two\n\nthree four"),
        ("<pre>n = 1 <span class=comment># one</span></pre>", "n = 1 # one"),
        (
            "<p>one <script src=/js/>let a;</script>two <script src='a.js'/>three",
            "one two three",
        ),
        (
            '<p>See <a class="related-link">a report</a> <i class=ad>now</i>.',
            "See a report now.",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off in a <a href='ta", "cut off in a"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        (f"<nav>{MENU_HTML}</nav><footer>Only furniture</footer>", ""),
    ],
)
def test_decodes_and_normalises_text_blocks(page, text):
    assert extracted(page) == text


@pytest.mark.parametrize(
    "debris", ["<div>", "<", "</b>", "<br>", "<a x='", "<!", "<nav></nav>"]
)
def test_large_malformed_html_does_not_overflow_stack_or_hang(debris):
    assert extracted(f"<p>{FIRST}</p>{debris * 50_000}").startswith(FIRST)


def test_scan_finds_maximum_subarray():
    rng = random.Random(0)
    for _ in range(100):
        scores = rng.choices([-1, -2, 3], k=25)
        max_sum = max(0, *(sum(scores[a:b]) for a, b in combinations(range(26), 2)))
        assert sum(scores[n] for n in main_text.best_stretch(scores)) == max_sum


def test_learned_weights_override_priors(spark):
    def make_page(n: int) -> tuple[str, str]:
        first, second = (
            " ".join(made_up.generate_text(n + size, size).split()) for size in (90, 45)
        )
        markup = (
            f"<div><p>{first}<div class=cookies>{second}</div></div><footer>{CHATTER}"
        )
        return markup, f"{first}\n\n{second}"

    weights = main_text.fit(
        create_literal_df(spark, map(make_page, range(30)), "html string, text string")
    )
    markup, expected = make_page(99)
    assert extracted(markup) != expected == extracted(markup, weights)


def test_job_requires_both_subarray_scan_and_learned_weights(
    spark, tmp_path, monkeypatch
):
    def make_page(n: int) -> tuple[str, str]:
        article, boilerplate = (
            " ".join(made_up.generate_text(n + size, size).split())
            for size in (150, 90)
        )
        tag = "article" if n % 2 else "div"
        return (
            f"<div>{MENU_HTML}</div><{tag}><p>{article}</{tag}><div class=teaser><p>{boilerplate}",
            article,
        )

    def count_correct() -> int:
        results = jobs.page_texts(spark, str(tmp_path)).collect()
        return sum(row.text == make_page(row.page_id)[1] for row in results)

    rows = [(n, None, make_page(n)[0]) for n in range(40)]
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    pages.coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    assert count_correct() == 40
    with monkeypatch.context() as patch:
        patch.setattr(main_text, "_EPOCHS", 0)
        assert count_correct() == 20
    monkeypatch.setattr(main_text, "best_stretch", lambda scores: range(len(scores)))
    assert count_correct() == 0


def test_learns_site_specific_boilerplate_from_labelled_pages(spark):
    def make_page(n: int) -> tuple[str, str]:
        article, boilerplate = (
            " ".join(made_up.generate_text(n + size, size).split()) for size in (90, 45)
        )
        return (
            f"<div><p>{article}</p></div><div class=x7><p>{boilerplate}</div>",
            article,
        )

    rows = [make_page(n) for n in range(30)] + [
        (None, "a"),
        ("<p>a", None),
        ("<p>a", "b"),
    ]
    weights = main_text.fit(
        create_literal_df(spark, rows * 2, "html string, text string")
    )
    for markup, expected in (make_page(n) for n in range(100, 110)):
        assert extracted(markup) != expected == extracted(markup, weights)


def test_learned_weights_generalise_to_pages_without_article_tag(spark):
    def make_page(n: int, article_tag: str, aside_tag: str) -> tuple[str, str]:
        article, boilerplate = (
            " ".join(made_up.generate_text(n + size, size).split())
            for size in (120, 60)
        )
        return (
            f"<{article_tag}><p>{article}</{article_tag}><{aside_tag}><p>{boilerplate}</{aside_tag}>",
            article,
        )

    pages = create_literal_df(
        spark, [make_page(n, "article", "aside")[:1] for n in range(30)], "html string"
    )
    weights = main_text.fit(main_text.label_by_markup(pages))
    markup, expected = make_page(99, "div", "div class=q3")
    assert extracted(markup) != expected == extracted(markup, weights)


def test_labels_only_pages_with_single_article_tag(spark):
    pages = [LAYOUTS["semantic"], LAYOUTS["table"], "<article>a</article>" * 2, None]
    labelled_df = main_text.label_by_markup(
        create_literal_df(spark, zip(pages), "html string")
    )
    assert [row.text for row in labelled_df.collect()] == [
        ARTICLE_TEXT,
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows(spark):
    long_page = f"<article><p>{made_up.LONG_TEXT}</article>"
    rows = [(None, None), (1, ""), (1, ""), (2, " <p> "), (3, long_page)]
    pages = made_up.with_colliding_columns(
        create_literal_df(spark, rows, "text int, html string")
    )
    result_df = main_text.extract_main_text(
        pages, main_text.fit(main_text.label_by_markup(pages))
    )
    *empty_texts, long_text = (row.text for row in result_df.collect())
    assert (empty_texts, long_text) == ([""] * 4, " ".join(made_up.LONG_TEXT.split()))
    made_up.assert_colliding_columns_preserved(result_df)
    assert main_text.extract_main_text(
        pages.limit(0), main_text.fit(result_df.limit(0))
    ).isEmpty()


def test_job_extracts_exact_article_text_from_every_page(spark, study_tables):
    pages = dict(
        jobs.table(spark, study_tables, "pages").select("page_id", "html").collect()
    )
    for row in jobs.page_texts(spark, study_tables, training_pages=50).collect():
        inner_html = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        assert (row.text, row.n_chars) == (
            text := "\n\n".join(filter(None, blocks)),
            len(text),
        )
    assert not pages
