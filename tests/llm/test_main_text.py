"""Test main text extraction on synthetic HTML pages."""

import html
import random
import re
import time
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.main_text import extract_main_text, main_text
from tests.llm.texts import column, prose, read_table_rows
from tests.support import assert_rows_equal

A, B, C = (prose(seed, 5) for seed in range(3))
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
BODY_HTML = f"<h1>Title</h1><p>{A}<h2>Part</h2><p>{B}</p><ul><li>one<li>two</ul><blockquote><p>Quote</blockquote><p>Ok"
SHORT_BODY_HTML = f"<h1>Title</h1><p>{A}<p>{B}</p>"
ARTICLE_TEXT = "\n\n".join(["Title", A, "Part", B, "one", "two", "Quote", "Ok"])
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> </b> <a <!-- <![ <script> & &#9999999999 " = > x. <h1>'.split()
COMMENTS_HTML = "".join(
    f'<article class="c"><p>{prose(seed, 9)}</p></article>' for seed in range(10, 16)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{LINKS_HTML}</header><article>{BODY_HTML}</article><aside>{C}</aside><footer>{C}</footer>",
        f'<div class="x1">{LINKS_HTML}</div><div class="x2">{BODY_HTML}</div><div class="x3"><p>Buy now, or never.</p></div>',
        f'<main><article>{BODY_HTML}<div class="ad-slot">{C}</div></article><section id="userComments">{COMMENTS_HTML}</section>',
        f'<body class="with-sidebar"><form><div class="sidebar">{C}</div><div class="post">{BODY_HTML}</div></form>',
        f"<table><tr><td class=l>{LINKS_HTML}<td class=r>{BODY_HTML}</table><div><div>Legal words here.</div></div>",
        f'<article>{BODY_HTML}</p><p hidden>{C}<form><label>Mail</label></form>{LINKS_HTML}<script>"</p>{C}"</script><!-- <p>x',
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div><p>{C}</div><div><h1>Title</h1><p>{A}<p>Ok</div><div><h3>More</h3><p>{C}</div>",
        f"<div class=k><h1>Title</h1><div class=m><p>{A}</div><a href=x>Buy</a><div class=n><p>Ok</div></div><p>{C}",
        f"<div class=k><div class=m><h1>Title</h1>{A}<br><br>Ok</div><div class=n>{COMMENTS_HTML.replace('article', 'div')}",
        f"<div class=k><h1>Title</h1><div>{A}</div><div>Ok</div></div><div class=n>{C}</div>",
        f"<div class=k><p>{C}</div><h1>Title</h1><p>{A}<p>Ok</p><div class=n><p>{C}</div>",
    ],
)
def test_selects_content_by_ratios_without_semantic_hints(page):
    assert main_text(page) == f"Title\n\n{A}\n\nOk"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=content-sidebar-wrap><div class=k><h2>Title</h2><p>{A}<p>{B}</div><div class=sidebar>{C}</div>",
        f"<form><div class=menu>{LINKS_HTML}</div><div class=k><h2>Title</h2><p>{A}<p>{B}</div></form>",
        f'<article class="post comments-open">{SHORT_BODY_HTML}</article><div id=comments>{COMMENTS_HTML}</div>',
        f"<form><div class=layout-sidebar><main>{SHORT_BODY_HTML}</main></div></form><div id=comments>{COMMENTS_HTML}</div>",
    ],
)
def test_keeps_article_inside_a_wrapper_named_like_boilerplate(page):
    assert main_text(page) == f"Title\n\n{A}\n\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div id=top><h1>Site</h1>{LINKS_HTML}</div><div id=k>{SHORT_BODY_HTML}</div>",
        f"<div id=top><h1><a href=/>Site</a></h1>{LINKS_HTML}</div><div id=k><h2>Title</h2><p>{A}<p>{B}</div>",
        f"<article>{SHORT_BODY_HTML}<h3><b>3 Comments</b></h3><div class=k><b>Al</b><p>{C}</div></article>",
        f"<article><h1>Title</h1><section><p>{A}</section><div><h2>Comments</h2><p>{C}</div><section><p>{B}</section>",
        f"<article>{SHORT_BODY_HTML}<section>{COMMENTS_HTML}</section></article>",
        f"<div class=k>{SHORT_BODY_HTML}</div><div class=n><article><p>Read this, too.</article><article><p>And this.</div>",
        f"<div class=k>{SHORT_BODY_HTML}</div><div class=n><article><b>Al</b><p>{C}</article></div>",
        f"<main><div id=leftsidebar><p>{C}</div>{SHORT_BODY_HTML}<ol class=commentlist><li><p>{C}</ol></main>",
        f"<article>{SHORT_BODY_HTML}<div itemprop=comment>{C}</div><div aria-label=Advertisement>{C}</div><video>{C}</video>",
    ],
)
def test_excludes_site_names_comments_and_teasers(page):
    assert main_text(page) == f"Title\n\n{A}\n\n{B}"


def test_keeps_content_resembling_boilerplate_and_returns_empty_for_boilerplate_only_pages():
    page = f"<article><h1>Title</h1><p>{A}<h2>Comments</h2><p class=commentary>{B}</article>"
    assert main_text(page) == f"Title\n\n{A}\n\nComments\n\n{B}"
    assert main_text(
        f"<article><h1>Title</h1><h4>3 comments</h4><p>{A}</article>"
    ).endswith(A)
    assert (
        main_text(
            f"<div id=comments><h2>Opinions</h2><div class=comment><p>{C}</div></div>"
        )
        == ""
    )
    assert main_text(f"<form><h2>Sign in</h2><p>{C}</form>") == ""


def test_keeps_title_above_the_paragraph_wrapper():
    assert (
        main_text(f"<div class=a><h1>Title</h1><div class=b><p>{A}<p>{B}</div></div>")
        == f"Title\n\n{A}\n\n{B}"
    )
    page = f"<article><header><h1>Title</h1><p>Share</header><div><div><p>{A}</div></div><p>End</article><p>{C * 9}"
    assert main_text(page) == f"Title\n\n{A}\n\nEnd"


TEASER_HTML = "<article><h3>Read next</h3><p>Another story, in brief.</p></article>"


@pytest.mark.parametrize(
    "page, blocks",
    [
        (f'<div id="content">{SHORT_BODY_HTML}</div>{TEASER_HTML}', ["Title", A, B]),
        (
            f'{TEASER_HTML}<div id="content"><header><h1>Title</h1></header><p>{A}</div>',
            ["Title", A],
        ),
        (
            f'<article><h1>Title</h1><p>{A}<section id="side-effects"><h2>Side effects</h2><p>{B}</section>'
            f'<section class="social-impact"><p>None.</section><h2 id="related-work">Related work</h2><p>{C}</p>'
            '<div class="social-share">Pass it on!</div><div id="related-posts"><p>More of the same.</div></article>',
            ["Title", A, "Side effects", B, "None.", "Related work", C],
        ),
        (
            '<article><p>see <a class="related-link">the report</a> for more'
            '<pre>x <span class="hljs-comment"># y</span></pre><pre><span class="comment"># z</span></pre>'
            '<p><span class="sponsored">Buy now.</span></article>',
            ["see the report for more", "x # y", "# z"],
        ),
        (
            f"<article><h1>Title</h1><svg/><p>{A}<svg class='i'/><p>{B}</article>",
            ["Title", A, B],
        ),
        (
            f"<article><header><h1>Title</h1><p>In short, yes.</p><div>By Al</div></header><p>{A}",
            ["Title", "In short, yes.", A],
        ),
    ],
)
def test_keeps_article_blocks_despite_misleading_tags_and_attributes(page, blocks):
    assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "page",
    [
        f"{TEASER_HTML}<div class=k><h2>Title</h2><p>{A}<p>{B}</div>",
        f"{TEASER_HTML}<article class=k><h2>Title</h2><p>{A}<p>{B}</article>",
        f"<div class=k>Welcome</div><section class=widget><h2>Title</h2><p>{A}<p>{B}</section>",
    ],
)
def test_ratios_override_tag_and_attribute_hints(page):
    assert main_text(page) == f"Title\n\n{A}\n\n{B}"
    with mock.patch("assaylake.llm.main_text._fused", return_value=1.0):
        assert main_text(page) != f"Title\n\n{A}\n\n{B}"


def test_extracts_articles_from_random_layouts():
    rng = random.Random(0)
    containers = "<article>{}</article>|<main><div>{}</div></main>|<div id=content>{}</div>|<div><div>{}</div></div>"
    boilerplate = [
        f"<nav>{LINKS_HTML}</nav>",
        f"<div>{LINKS_HTML}</div>",
        f"<aside>{C}</aside>",
        f"<p class=cookie-bar>{C}</p>",
    ]
    boilerplate += [
        f"<div id=comments>{COMMENTS_HTML}</div>",
        TEASER_HTML,
        f"<footer>{C}</footer>",
        "<div class=x>Log in</div>",
    ]
    for seed in range(300):
        paragraphs = [
            prose(seed * 10 + i, rng.randint(2, 6)) for i in range(rng.randint(1, 6))
        ]
        article = "<h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        parts = [
            rng.choice(containers.split("|")).format(article),
            *rng.sample(boilerplate, rng.randint(0, 6)),
        ]
        rng.shuffle(parts)
        assert main_text("".join(parts)).split("\n\n") == ["Title", *paragraphs], parts


def test_keeps_both_tag_paths_when_scores_tie():
    assert (
        main_text(f"<div class=a><p>{A}</div><div class=b><p>{B}</div>")
        == f"{A}\n\n{B}"
    )


@pytest.mark.parametrize(
    "opening, repeated",
    [("<ul><li><ul>", "<div><li></li>"), ("<article>", "<ul><li>a, b.")],
)
def test_runtime_scales_linearly_with_nesting_depth(opening, repeated):
    def measure_cpu_seconds(depth: int) -> float:
        start_time = time.process_time()
        main_text(opening + repeated * depth)
        return time.process_time() - start_time

    assert measure_cpu_seconds(16_000) < 24 * measure_cpu_seconds(2_000) + 0.2


def test_decodes_entities_normalizes_whitespace_and_strips_inline_markup():
    page = '<p> A&amp;B &lt;i&gt;\n\t&#233;&#x1F600; un<b>split</b><br>1 < 2 <a title="a>b" href=x>link</a> here'
    assert main_text(page) == "A&B <i> é😀 unsplit 1 < 2 link here"


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_rows(table):
    nested_page = "<div>" * 50_000 + "deep"
    long_page = "word " * 100_000
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        (nested_page, "deep"),
        (long_page, long_page.strip()),
        ("<a " * 50_000, ""),
    ]
    cases += [("&#" + "1" * 9_000, "�"), ("x", "x"), ("x", "x")]
    pages = table([(page, 1) for page, _ in cases], "html string, text int")
    assert_rows_equal(extract_main_text(pages), cases)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_returns_the_article_of_each_page(spark, corpus_tables):
    texts = column(queries.page_texts(spark, corpus_tables), "text", "page_id")
    for row in read_table_rows(corpus_tables, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        expected = (
            " ".join(html.unescape(re.sub(r"<b>|<br>", " ", block)).split())
            for block in blocks
        )
        assert texts[row["page_id"]] == "\n\n".join(filter(None, expected))
