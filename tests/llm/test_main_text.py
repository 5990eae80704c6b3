"""The sites and pages in this module are synthetic test data."""

from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.main_text import extraction, markup
from flagfall.llm.main_text.article import RepetitionThresholds, extract_article_text
from flagfall.llm.main_text.extraction import extract_main_text
from flagfall.llm.main_text.outline import Outline
from flagfall.llm.main_text.repeats import TokenStream, build_suffix_array
from flagfall.llm.main_text.sketch import Slots, find_shared_slots
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.traffic import measure_shuffle_bytes

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "We use small files to remember you and you agree to that by reading on"

# Each layout contains a headline and two paragraphs. The advert and the comment vary by page.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header><h1>{title}</h1>"
    "<p>By us</p></header><p>{first}<aside>{advert}</aside><p>{second}<footer>Share</footer></article>"
    "<section id=comments><article><p>{comment}</article></section></main><footer>{notice}</footer>",
    "named": "<div class='page has-sidebar'><div id=topMenu>Home</div><div class=post><h1>{title}</h1><p>{first}</p>"
    "<div class=ad-slot>{advert}</div><p>{second}</p></div><div class=comment-list><p>{comment}</p></div></div>",
    "unnamed": "<div class=a>{notice}</div><div class=b><h2>{title}</h2><div class=t>{first}</div><div class=c>"
    "Seen {number} times</div><div class=t>{second}</div></div><div class=d><div>{advert}</div></div>",
    "discussed": "<div class=a><h1>{title}</h1><p>{first}<p>{second}</div><div class=b><p>{comment}<p>{comment}</div>",
    "flat": "<p>{notice}<p>Home<h1>{title}</h1><p>{first}<p>{second} {notice}<p>Page {number} of our site",
    "table": "<form><table><tr><td><a href=/>Home</a><br><a href=/x>{advert}</a><td><h1>{title}</h1>{first}<br>{second}"
    "<tr><td>{notice}</table></form>",
}


def page(layout, number, **overrides):
    """Return a generated page's HTML and its expected article text."""
    article = {
        "title": generate_text(5, number),
        "first": generate_text(50, 1000 + number),
        "second": generate_text(30, 2000 + number),
    } | overrides
    boilerplate = {
        "advert": generate_text(9, 3000 + number),
        "comment": generate_text(120, 4000 + number),
        "notice": COOKIE_NOTICE,
    }
    return LAYOUTS[layout].format(**article, **boilerplate, number=number), " ".join(
        article.values()
    )


def extract_texts(spark, urls_and_html):
    rows = [(page_id, *pair) for page_id, pair in enumerate(urls_and_html)]
    results = extract_main_text(
        with_conflicting_columns(create_literal_df(spark, rows, PAGES_SCHEMA))
    ).collect()
    assert sorted((row.page_id, row.url) for row in results) == [
        row[:2] for row in rows
    ]
    return [row.text for row in sorted(results)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    suffix_array, _ = build_suffix_array(np.array(tokens, int), depth)
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=9), max_size=3), max_size=5),
    st.integers(1, 6),
)
def test_repeat_counts_match_brute_force_search(pages, shingle_size):
    padding = shingle_size // 2
    padded_pages = [
        ["<" * padding + block + ">" * padding for block in page] for page in pages
    ]

    def get_max_page_count(block, pos):
        shingles = (
            block[start : start + shingle_size]
            for start in range(max(pos - shingle_size + 1, 0), pos + 1)
        )
        return max(
            sum(shingle in "|".join(page) for page in padded_pages)
            for shingle in shingles
            if len(shingle) == shingle_size
        )

    stream = TokenStream(
        [
            Outline.of("".join(f"<p>{' '.join(block)}" for block in page))
            for page in pages
        ],
        shingle_size,
    )
    for counts_by_block, page in zip(
        stream.per_word(stream.pages_with_piece()), padded_pages, strict=True
    ):
        for counts, block in zip(counts_by_block, page, strict=True):
            assert counts.tolist() == [
                get_max_page_count(block, pos)
                for pos in range(padding, len(block) - padding)
            ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <td> <a> <nav> </nav> <main> <h1> <svg> <![ < & x".split()
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    outline = Outline.of("".join(fragments))
    text = extract_article_text(
        outline,
        [np.zeros(len(block.text.split())) for block in outline.blocks],
        1,
        RepetitionThresholds(),
    )
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "group_bytes", [2**21, 20_000], ids=["whole hosts", "split hosts"]
)
def test_extracts_only_article_text_from_every_layout(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(extraction, "BYTES_PER_GROUP", group_bytes)
    pages = {
        f"https://{layout}.example/{number}": page(layout, number)
        for layout in LAYOUTS
        for number in range(60)
    }
    assert extract_texts(spark, [(url, html) for url, (html, _) in pages.items()]) == [
        text for _, text in pages.values()
    ]


@pytest.mark.parametrize("group_pages", [1, 7, 200])
def test_repeats_are_counted_per_host_regardless_of_group_size(
    spark, monkeypatch, group_pages
):
    """A paragraph is boilerplate when it appears on 28 of 40 pages, but not on 27. For a widget, two pages suffice."""
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", group_pages)
    template = generate_text(12, 100)
    common = generate_text(12, 101)
    widget = f"<div class=x>{generate_text(12, 102)}</div>"
    repeats = [
        f"<p>{template * (n < 28)}<p>{common * (n >= 13)}{widget * (n % 20 == 0)}"
        for n in range(40)
    ]
    pages = [
        f"<p>{generate_text(40, n)}{repeated}" for n, repeated in enumerate(repeats)
    ]
    expected = [
        f"{generate_text(40, n)} {common * (n >= 13)}".strip() for n in range(40)
    ]
    assert extract_texts(spark, [("//a.example", html) for html in pages]) == expected


@pytest.mark.parametrize("group_pages", [50, 1000], ids=["split host", "whole host"])
def test_removes_rare_widgets_and_template_notices_on_large_host(
    spark, monkeypatch, group_pages
):
    """Each template covers under half of the 600 pages, and one only ten. A widget appears on two, a quote on 60."""
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", group_pages)
    notices = {
        "news": f"<p>{COOKIE_NOTICE}",
        "blog": f"<p>{generate_text(12, 900)}",
        "shop": f"<ul><li>{generate_text(12, 901)}</ul>",
    }
    widget = f"<div class=x>{generate_text(12, 902)}</div>"
    quote = generate_text(12, 903)
    templates = ["news"] * 295 + ["blog"] * 295 + ["shop"] * 10
    articles = [[generate_text(40, n), *[quote] * (n % 10 == 0)] for n in range(600)]
    pages = [
        f"<article class='{name} post-{n}'><p>{'<p>'.join(articles[n])}{widget * (n in (1, 400))}{notices[name]}</article>"
        for n, name in enumerate(templates)
    ]
    assert extract_texts(spark, [("//a.example", html) for html in pages]) == list(
        map(" ".join, articles)
    )


def test_split_host_shuffle_is_smaller_than_input(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", 20)
    articles = [generate_text(2000, n) for n in range(100)]
    pages = [("//a.example", f"<p>{article}<p>{COOKIE_NOTICE}") for article in articles]
    texts, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: extract_texts(spark, pages)
    )
    assert texts == articles
    assert 0 < shuffle_bytes < sum(map(len, articles))


@pytest.mark.parametrize("shard_bytes", [50, 5000])
def test_removes_widget_shared_by_two_pages_regardless_of_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", 7)
    monkeypatch.setattr(extraction, "BYTES_PER_SHARD", shard_bytes)
    widgets = [generate_text(12, 500 + (n // 2 if n < 40 else n)) for n in range(60)]
    pages = [
        f"<article><p>{generate_text(40, n)}<div class=x>{widget}</div><p>{COOKIE_NOTICE}"
        for n, widget in enumerate(widgets)
    ]
    expected = [
        f"{generate_text(40, n)} {widget * (n >= 40)}".strip()
        for n, widget in enumerate(widgets)
    ]
    assert extract_texts(spark, [("//a.example", html) for html in pages]) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-40, 40)), max_size=4),
    st.sampled_from([0, 5, 2**24]),
    st.integers(1, 5),
)
def test_sketches_have_no_false_negatives_for_shared_shingles(
    groups, host_bytes, num_shards
):
    slots = Slots.of(host_bytes, num_shards)
    arrays = [np.array(shingles, np.int64) for shingles in groups]
    sketches = [dict(zip(*slots.sketch(shingles), strict=True)) for shingles in arrays]
    for shard in set().union(*sketches):
        shard_sketches = [sketch for sketch in sketches if shard in sketch]
        for sketch, shared in zip(
            shard_sketches,
            find_shared_slots([sketch[shard] for sketch in shard_sketches]),
            strict=True,
        ):
            sketch[shard] = shared
    for shingles, sketch in zip(arrays, sketches, strict=True):
        candidates = set(
            shingles[slots.may_hold(list(sketch), list(sketch.values()), shingles)]
        )
        expected = {
            shingle
            for shingle in shingles
            if sum(shingle in group for group in groups) > 1
        }
        assert candidates == expected if host_bytes == 2**24 else candidates >= expected


@pytest.mark.parametrize("vocabulary", [2**15, 2**20, 2**40])
@pytest.mark.parametrize("depth", [1, 4, 7, 8])
def test_suffixes_with_large_token_ids_are_sorted(vocabulary, depth):
    tokens = np.random.default_rng(0).choice([0, 1, vocabulary - 1], 3000).tolist()
    suffix_array, _ = build_suffix_array(np.array(tokens), depth)
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )


TAGS = '<p>|</p>|</P>|<a href="/x">|</a>|<div class="ad">|<div class="a&amp;b">|<p hidden="">|</div>|<br>|<br/>|<h1>'
TAGS += '|<script>|</script>|<title>|</title>|<xmp>|<b id="|">|<!--|-->|<|&amp;|x| '


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(TAGS.split("|"))).map("".join))
def test_tag_parsing_fast_path_matches_stdlib_parser(html):
    fast_outline = Outline.of(html)
    with pytest.MonkeyPatch.context() as patch:
        for method in ("parse_starttag", "parse_endtag", "updatepos"):
            patch.setattr(markup._BlockParser, method, getattr(HTMLParser, method))
        assert fast_outline == Outline.of(html)


def test_handles_split_host_groups_without_text(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_GROUP", 1)
    assert (
        extract_texts(
            spark, [("//a.example", html) for html in [None, "", "<p>ba"] * 2]
        )
        == ["", "", "ba"] * 2
    )


@pytest.mark.parametrize(
    "lengths", [(100, 5000, 30), (400, 300, 300), (5000, 20, 3), (20, 5000, 20)]
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "parts",
    [
        "<section>{}<p>{}</p></section><section>{}</section><section><p>{}</p></section>",
        "<section class=a>{}<p>{}</section><section class=b><p>{}</section><section class=c><ul><li>{}</ul></section>",
        "<div class=part-1><div>{}<p>{}</div></div><div class='part-2 wide'><div><p>{}</div></div><p>{}</p>",
        "<div>{}<p>{}</div><div><p>{}</div>{}",
    ],
)
def test_preserves_all_sections_without_article_tag(parts, heading, lengths):
    title = generate_text(5, 9)
    texts = [generate_text(num_words, seed) for seed, num_words in enumerate(lengths)]
    article = parts.format(f"<{heading}>{title}</{heading}>", *texts)
    outline = Outline.of(
        f"<div><a href=/>Home</a></div><div>{article}</div><div class=x><p>{generate_text(40, 8)}</div>"
    )
    page_counts = [np.zeros(len(block.text.split())) for block in outline.blocks]
    assert (
        extract_article_text(outline, page_counts, 1, RepetitionThresholds()).split()
        == " ".join([title, *texts]).split()
    )


def test_text_repeated_across_hosts_is_not_boilerplate(spark):
    assert all(
        COOKIE_NOTICE in text
        for text in extract_texts(
            spark, [(f"//{n}.example/", page("flat", n)[0]) for n in range(8)]
        )
    )


def test_preserves_duplicate_pages_and_shared_paragraphs(spark):
    quoted = [
        page("unnamed", number, second=generate_text(30, 9)) for number in range(4)
    ]
    mixed = [
        *quoted,
        *[page("unnamed", 4)] * 9,
        *(page("unnamed", number) for number in range(5, 12)),
    ]
    republished = [
        page("semantic", number, first=generate_text(50, 9)) for number in range(8)
    ]
    pages = [("//a.example", html) for html, _ in mixed] + [
        ("//b.example", html) for html, _ in republished
    ]
    assert extract_texts(spark, pages) == [text for _, text in mixed + republished]


def test_handles_html_entities_and_edge_cases(spark):
    long_text = generate_text(100_000, 0)
    cases = {
        "<title>t</title><style>p{}</style><script>var a='</p>x'</script><!-- c --><p> a&amp;b &#233;&#x1F600;\n"
        "&lt;i&gt; <b>bo</b>ld<br>next<p hidden>no</p><form>Search</form>": "a&b é😀 <i> bold next",
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no markup": "no markup",
        f"<![odd]>1 < 2 &#{'9' * 5000}; <a href='cut off": "1 < 2 \ufffd",
        "<div>" * 20_000 + "deep": "deep",
        f"<article><p>{long_text}": long_text,
    }
    assert extract_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )
    assert extract_texts(spark, [("not a url", None)]) == [""]
    assert extract_texts(spark, []) == []
