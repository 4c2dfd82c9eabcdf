import html
import random
import re

import pytest

from cellgauge.llm.queries import page_main_text
from cellgauge.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from cellgauge.sources.tables import load_table
from tests.llm.corpus import table, generate_words

PAGE_SCHEMA = "page_id bigint, url string, html string, text string"
# Synthetic sites. The first has no semantic markup, so only entropy can identify its boilerplate.
LAYOUTS = {
    "bare": """<div><div>Everything about gardens since 1999</div><div><h1>{title}</h1>
        <p>{first}<p>{second}<div class=q7>Printed {number} times</div></div>
        <div><p>We store small files on your device to count visits.</div></div>""",
    "named": """<body class="has-sidebar"><header><h1>Garden</h1></header><nav><a href=/>Home</a>
        </nav><main><article><header><h1>{title}</h1></header><p>{first}</p>
        <div class="ad-slot">{other}</div><p>{second}</p><form><label>Mail</label></form></article>
        <section id="comments"><article><p>{other}</p></article></section></main>
        <aside>{other}</aside><footer>{number}</footer>""",
    "wrapped": """<form><table><tr><td><a href=/a>{other}</a><td><h1>{title}</h1><div class=t>
        {first}</div><div class=t>{second}</div></table>
        <div class=c9><p>Thanks, {title}</div></form>""",
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "plain &amp; simple &#x41;&nbsp; text": "plain & simple A text",
    "<p>a <b>b<br>c<p>d</b> 1 < 2<script>x='</p>'</script><!-- <p>no -->": "a b c\n\nd 1 < 2",
    '<P title="a>b">kept<span hidden>not</span></P><style>p{}': "kept",
    "<div>" * 5000 + "deep": "deep",
    "<p>" + "long " * 200_000: ("long " * 200_000).strip(),
    "<p>&#" + "9" * 5000 + ";": "�",
    "<nav>only a menu</nav><a href='": "",
}


def make_site_pages(layout, num_pages):
    rng, rows = random.Random(num_pages), []
    for page_id in range(num_pages):
        parts = {
            p: " ".join(generate_words(rng, 30)).replace("w", p)
            for p in ("first", "second", "other")
        }
        title = "".join(rng.choices("abcdefgh", k=12))
        markup = LAYOUTS[layout].format(title=title, number=page_id, **parts)
        article = "\n\n".join([title, parts["first"], parts["second"]])
        rows.append(
            (page_id, f"https://{layout}{num_pages}.example/{page_id}", markup, article)
        )
    return rows


def test_extracts_main_text_from_sites_and_edge_case_pages(spark):
    rows = (
        make_site_pages("bare", 12)
        + make_site_pages("named", 6)
        + make_site_pages("named", 1)
        + make_site_pages("wrapped", 5)
    )
    rows += make_site_pages("named", 2)[:1] * 4
    rows += [(None, None, markup, text) for markup, text in EDGE_CASE_PAGES.items()]
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA)).collect()
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_node_importance_matches_hand_computed_entropy(spark):
    texts = ["a" * 100, "a" * 100, "b" * 100, "c" * 100]
    rows = [
        (
            n,
            "http://x.example/",
            f"<div><h2>Same</h2><p>{text}</p>{'<pre>z</pre>' * (n % 2)}",
            "",
        )
        for n, text in enumerate(texts)
    ]
    tree = build_site_style_tree(
        parse_pages(table(spark, rows, PAGE_SCHEMA)), 0.4
    ).collect()
    content_scores = sorted(node.content for node in tree if node.content is not None)
    assert content_scores == pytest.approx([0.0, 0.5, 0.75])
    assert max(node.presentation for node in tree) == pytest.approx(0.5)
    assert [node.content for node in tree if node.noisy_branch] == [0.0]


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_main_text_matches_article_content(spark, sample_dir):
    expected = {}
    for page in load_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        ]
        expected[page.page_id] = "\n\n".join(filter(None, blocks))
    assert {
        r.page_id: r.text for r in page_main_text(spark, sample_dir).collect()
    } == expected
