"""Test main-text extraction on synthetic pages with several layouts."""

import html
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from kerbside.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    sample_weakly_labelled_pages,
)
from kerbside.llm.queries import main_text, read_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, to_sorted_tuples

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
LAYOUTS = {
    "landmarks": "<header><h1>Site</h1></header><nav>{menu}</nav><div>{other}</div><main><article>{first}"
    "<aside>{other}</aside>{rest}<footer>{other}</footer></article><section id=comments><article><p>{long}"
    "</article></section></main><form><p>{other}<input></form>",
    "class names": '<div class="sidebar-left"><div id="cookieNotice"><p>{other}</div><div class="top-menu">{menu}'
    '</div><div class="story has-ads">{first}<div class="ad-slot"><div><p>{other}</div></div>{rest}</div>'
    '<div class="comments"><p>{long}<p>{other}</div><p style="display: none">{other}</div>',
    "no hints": "<table><tr><td>{menu}<td><div>{first}{rest}</div><td>{menu}<div>Five words of an advert</div></table>"
    "<div><div>Copyright of the site</div></div>",
    "meaningless classes": "<div class=a>{menu}</div><div class=b><div class=c>{first}</div><div class=c>{rest}</div>"
    "</div><div class=d><div class=e><b>Reader</b><p>{other}</p></div><div class=e><p>{other}</p></div></div>",
    "one big form": "<form><div>{menu}</div><div>{first}{rest}</div><div>{menu}</div></form>",
}


def page(rng, layout):
    """Generate a page and return its HTML and expected main text."""
    title, *paragraphs = (generate_text(rng, n_words) for n_words in (5, 40, 3, 60, 8))
    first = f"<h1>{title}</h1><p>{paragraphs[0]}</p>"
    rest = "".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs[1:])
    body = layout.format(
        menu=MENU,
        first=first,
        rest=rest,
        other=generate_text(rng, 25),
        long=generate_text(rng, 300),
    )
    head = '<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>x="</p><p>"</script></head>'
    return f"{head}<body>{body}", " ".join([title, *paragraphs])


def extracted(weights, page_html):
    return weights.main_texts(pa.array([page_html], pa.string()))[0].as_py()


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(13)
    pages = [(page_id, page(rng, LAYOUTS["landmarks"])[0]) for page_id in range(60)] + [
        (None, ""),
        (99, None),
    ]
    return fit_token_weights(
        sample_weakly_labelled_pages(
            make_df(spark, "page_id bigint, html string", pages)
        )
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(14)
    for size in list(range(12)) * 20:
        scores = [rng.randint(-4, 3) for _ in range(size)]
        sums = (
            sum(scores[start:end]) for start, end in combinations(range(size + 1), 2)
        )
        assert sum(scores[find_max_subarray(scores)]) == max([0, *sums])
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_default_and_learned_weights(learned, layout):
    page_html, text = page(random.Random(15), LAYOUTS[layout])
    assert extracted(TokenWeights(), page_html) == text
    assert extracted(learned, page_html) == text


def test_learned_weights_are_negative_only_for_tags(learned):
    assert learned.counts and all(
        (learned.weight(kind) < 0) == (kind[1] == "tag") for kind in learned.counts
    )


def test_training_on_labelled_pages_fixes_layout_that_default_weights_get_wrong(spark):
    rng = random.Random(16)
    layout = "<div>{first}{rest}</div><div><blockquote>{other}</blockquote></div>"
    labelled_pages = [page(rng, layout) for _ in range(60)] + [
        ("<p>one", "another"),
        (None, None),
    ]
    page_html, text = page(rng, layout)
    assert extracted(TokenWeights(), page_html) != text
    assert (
        extracted(
            fit_token_weights(
                make_df(spark, "html string, text string", labelled_pages)
            ),
            page_html,
        )
        == text
    )


@pytest.mark.parametrize("max_pages", [6, 50])
def test_only_weakly_labelled_pages_count_towards_max_pages(spark, max_pages):
    labelled_templates = [
        "<article>{}</article>",
        "<MAIN>{}</MAIN>",
        "<div role = 'main'>{}</div>",
        "<div role=article>{}</div>",
    ]
    unlabelled_templates = ["<p>{}", "<!-- <article> --><p>{}", "<main></main><p>{}"]
    rows = [
        (page_id, labelled_templates[page_id % 4].format(f"page {page_id}"))
        for page_id in range(12)
    ]
    rows += [
        (page_id, unlabelled_templates[page_id % 3].format("unmarked"))
        for page_id in range(12, 1200)
    ]
    texts = [
        row.text
        for row in sample_weakly_labelled_pages(
            make_df(spark, "page_id bigint, html string", rows), max_pages
        ).collect()
    ]
    assert len(texts) == len(set(texts)) == min(max_pages, 12)
    assert set(texts) <= {f"page {page_id}" for page_id in range(12)}


def test_handles_empty_malformed_and_deeply_nested_html(spark):
    long_text = generate_text(random.Random(1), 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><script>never closed <p>text": "",
        "no markup, and 1 < 2": "no markup, and 1 < 2",
        "<article><P>a&amp;b &lt;p&gt; &#233;&nbsp;\n x<b>y</b>z<br>end</b></i><!-- <p>no": "a&b <p> é xyz end",
        '<article><p title="a > b">one<!-- x -->word<p class=ad>buy<p>two</article></article><a href="': "oneword two",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + long_text: long_text,
    }
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            "html string, text int",
            [(page_html, 1) for page_html in [*cases, ""]],
        )
    )
    assert_rows(
        extract_main_text(pages_df).select("html", "text"), [*cases.items(), ("", "")]
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, "page_id bigint, html string", [])
    assert (
        extract_main_text(
            pages_df, fit_token_weights(sample_weakly_labelled_pages(pages_df))
        ).collect()
        == []
    )


def test_main_text_query_returns_article_text_of_every_page(spark, export):
    expected = []
    for page_id, url, page_html in to_sorted_tuples(
        read_table(spark, export, "pages").select("page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(main_text(spark, export), expected)
