"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacesetter.llm.extraction import (
    extract_main_text,
    count_pages_per_ngram,
    build_suffix_array,
)
from pacesetter.llm.markup import extract_text_blocks
from pacesetter.llm.queries import page_texts
from pacesetter.llm.ranges import Ranges
from pacesetter.llm.tables import SCHEMAS, read_corpus
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.samples import make_df


def pages(rows):
    return make_df(SCHEMAS["pages"], list(rows))


def extract_texts(rows, **options):
    return extract_main_text(with_clashing_columns(pages(rows)), **options).select(
        "page_id", "text"
    )


def article(seed: int) -> list[str]:
    return [
        generate_text(seed, 6),
        generate_text(1_000 + seed, 80),
        generate_text(2_000 + seed, 40),
    ]


def generate_unmarked_page(seed: int, blocks: list[str]) -> str:
    """Generate a page with no semantic markup to distinguish the article from boilerplate."""
    title, *paragraphs = blocks
    menu = "".join(
        f"<div class=x>{entry}</div>"
        for entry in ("Home", "World", "Sport", "Contact us")
    )
    body = "<div class=z>Advertisement</div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    notice = f"<div class=w>{generate_text(9_000 + seed % 3, 15)}</div><div class=v>Page {seed}. {generate_text(9_999, 25)}</div>"
    return f"<body>{menu}<div class=y><h1>{title}</h1>{body}</div>{notice}"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 9))
def test_suffix_array_and_ngram_page_counts_match_brute_force(tokens, depth):
    ngrams = [tokens[i : i + depth] for i in range(len(tokens))]
    suffix_array, _ = build_suffix_array(np.array(tokens), depth)
    assert [ngrams[i] for i in suffix_array] == sorted(ngrams)
    expected = [
        len({i // 10 for i, other in enumerate(ngrams) if other == ngram})
        for ngram in ngrams
    ]
    assert (
        count_pages_per_ngram(
            np.array(tokens), np.arange(len(tokens)) // 10, depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- c --><p>a &amp;\n b&#33;",
            "a & b!",
        ),
        (
            "<p><b>1<br>2<p>th<i>re</i>e <a href=/>link</a></p></b></div><ul><li>4<li>*</ul>",
            "1\n2\nthree link\n4\n*",
        ),
        (
            "<div>out</div><article><header><h1>T</h1>By me</header><p>in<footer>f</footer></article>",
            "T\nin",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>in</p><aside>s</aside><form>f<select><option>o</form>",
            "in",
        ),
        (
            "<main><p>in</p><section id=comments><article>c</article></section><div class=adSlot>a</div></main>",
            "in",
        ),
        (
            "<form><div class='page has-sidebar'><article><p>in<span hidden>x</span></article></div></form>",
            "in",
        ),
        (
            "<div><a href=/a>Home</a> | <a href=/b>News</a></div><div class=shadow>in</div>",
            "in",
        ),
        (
            "<![broken[ x ]]><p>1 < 2</p><svg><title>i</title></svg><p>cut off<a hre",
            "1 < 2\ncut off",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_extracts_visible_content_from_html(markup, text):
    actual = "\n".join(
        block.text for block in extract_text_blocks(markup) if not block.is_furniture
    )
    assert actual.removesuffix("<a hre") == text


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<div class=content-sidebar-wrap><h1>T</h1><p>{0}</p><div class=sidebar><p>{0} s</div></div>",
            "T\n{0}",
        ),
        (
            "<div>out</div><article class='post comments-open'><h1>T</h1><p>{0}<p class=comment>c</article>",
            "T\n{0}",
        ),
        (
            "<div id=masthead><h1>Site</h1></div><div class=sidebar-left><h1>T</h1><p>{0}<nav>n</nav></div>",
            "T\n{0}",
        ),
        (
            "<div class=cookie-notice><h1>Cookies</h1><p>{0}</div><h1>T</h1><p>short",
            "T\nshort",
        ),
        (
            "<div id=masthead><h1>Site</h1><p>tagline</div><div class=comments><p>{0}</div>",
            "",
        ),
        ("<aside><h1>T</h1><p>{0}</aside>", ""),
    ],
    ids=range(6),
)
def test_keeps_article_despite_misleading_container_class(markup, text):
    blocks = extract_text_blocks(markup.format(generate_text(0, 60)))
    assert "\n".join(
        block.text for block in blocks if not block.is_furniture
    ) == text.format(generate_text(0, 60))


@pytest.mark.parametrize("part_bytes", [1 << 20, 25_000])
def test_detects_boilerplate_by_repetition_without_semantic_markup(part_bytes):
    rows = [
        (
            seed,
            f"https://News.example:8080/{seed}",
            generate_unmarked_page(seed, article(seed)),
        )
        for seed in range(80)
    ]
    with patch.object(
        Ranges, "deal", autospec=True, side_effect=Ranges.deal
    ) as partition_spy:
        actual_df = extract_texts(rows, part_bytes=part_bytes)
    assert_same_rows(
        actual_df, [(seed, "\n".join(article(seed))) for seed in range(80)]
    )
    assert (
        np.count_nonzero(partition_spy.call_args.args[0].counts) >= 80_000 // part_bytes
    )


@pytest.mark.usefixtures("as_if_large")
def test_removes_notice_shared_by_two_pages_in_different_partitions():
    def make_page(seed: int) -> str:
        notice = (
            generate_text(5_000 + seed // 2, 15)
            if seed < 58
            else generate_text(6_000 + seed, 15)
        )
        return f"<p>{generate_text(seed, 90)}</p><div class=w>{notice}</div>"

    rows = [(seed, "a.example", make_page(seed)) for seed in [*range(60), 59, 59]]
    expected = [
        (n, generate_text(n, 90) + f"\n{generate_text(6_000 + n, 15)}" * (n >= 58))
        for n, *_ in rows
    ]
    assert_same_rows(extract_texts(rows, part_bytes=8_000), expected)


@pytest.mark.parametrize("part_bytes", [5_000, 60_000])
def test_body_text_frequency_is_computed_per_host_not_per_partition(part_bytes):
    def make_paragraphs(seed: int) -> list[str]:
        return [
            generate_text(seed, 30),
            *[generate_text(7_000, 12)] * (seed < 159),
            *[generate_text(8_000, 12)] * (seed >= 40),
        ]

    rows = [
        (
            seed,
            "a.example",
            f"<article><p>{'<p>'.join(make_paragraphs(seed))}</article>",
        )
        for seed in range(200)
    ]
    expected = [
        (seed, "\n".join(make_paragraphs(seed)[: 1 + (seed < 159)]))
        for seed in range(200)
    ]
    assert_same_rows(extract_texts(rows, part_bytes=part_bytes), expected)


def test_duplicate_articles_and_quotations_are_not_boilerplate():
    articles = (
        [article(seed) for seed in range(9)]
        + [article(0)] * 30
        + [[*article(50), article(1)[2]]]
    )
    rows = [
        (seed, "//a.example/", generate_unmarked_page(seed, blocks))
        for seed, blocks in enumerate(articles)
    ]
    assert_same_rows(
        extract_texts(rows),
        [(seed, "\n".join(blocks)) for seed, blocks in enumerate(articles)],
    )


def test_removes_repeated_notice_even_when_it_is_the_longest_block():
    notice = f"<div class=w>{generate_text(9_000, 200)}</div>"
    rows = []
    expected = []
    layouts = [
        "<div><h1>{}</h1><p>{}<p>{}</div>" + notice,
        notice + "<div><p>{}<p>{}<p>{}</div>",
    ]
    for host, layout in enumerate(layouts):
        for seed in [*range(6), 0]:
            expected.append((len(rows), "\n".join(article(seed))))
            rows.append((len(rows), f"{host}.example", layout.format(*article(seed))))
    assert_same_rows(extract_texts(rows), expected)


def test_removes_unique_text_outside_headline_container():
    title, *paragraphs = blocks = article(0)
    sections = "".join(f"<div><p>{text}</div>" for text in paragraphs)
    teaser = f"<article>{generate_text(1, 9)}</article>"
    reply = f"<div class=q><p>{generate_text(2, 50)}</div>"
    markup = f"<body>{teaser}<div class=y><div><h1>{title}</h1></div>{sections}</div>{reply * 3}"
    assert collect_rows(extract_texts([(1, None, markup)])) == [(1, "\n".join(blocks))]


def test_repeated_paragraph_removal_is_scoped_to_host():
    boilerplate = "Support our work with a donation of any size today."
    hosts = ["a.example"] * 6 + ["b.example", None]
    rows = [
        (seed, host, f"<article><p>{generate_text(seed, 50)}<p>{boilerplate}</article>")
        for seed, host in enumerate(hosts)
    ]
    assert_same_rows(
        extract_texts(rows),
        [
            (seed, generate_text(seed, 50) + f"\n{boilerplate}" * (seed > 5))
            for seed in range(8)
        ],
    )


def test_preserves_edge_case_rows():
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "text"),
        (3, "x", "<p>a"),
        (3, "x", "<p>a"),
        (4, "x", long_text),
    ]
    assert_same_rows(
        extract_texts(rows),
        [(1, ""), (2, ""), (None, "text"), (3, "a"), (3, "a"), (4, long_text)],
    )
    assert collect_rows(extract_texts([])) == []


def test_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article_text(markup: str) -> str:
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = [
        (page_id, extract_article_text(markup))
        for page_id, _, markup in collect_rows(read_corpus(spark, large_dir, "pages"))
    ]
    assert_same_rows(page_texts(spark, large_dir).select("page_id", "text"), expected)
