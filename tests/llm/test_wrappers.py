"""Main text of pages that share a template."""

from __future__ import annotations

import time

from logweave.llm.wrappers import main_text, merge, page_tree, template_rules


def extracted(pages: list[str]) -> list[str]:
    wrapper = page_tree(pages[0])
    for page in pages[1:]:
        wrapper = merge(wrapper, page_tree(page))
    return [main_text(page, template_rules(wrapper)) for page in pages]


def test_template_decides_inside_and_outside_the_article():
    pages = [f"<body><h1>Title {i}</h1><h2>Our paper</h2><article><p>Story {i}</p><div>Read more with us</div></article></body>" for i in range(8)]
    assert extracted(pages) == [f"Title {i} Story {i}" for i in range(8)]


def test_role_words_do_not_hide_the_article():
    pages = [f'<body><div class="ad">Buy {i}</div><div class="page sidebar"><article class="post with-sidebar"><div class="entry-header">Title {i}</div>'
             f'<p>Story {i}</p><div class="related">Other {i}</div></article></div></body>' for i in range(8)]
    assert extracted(pages) == [f"Title {i} Story {i}" for i in range(8)]
    assert extracted([p.replace("article", "section") for p in [f'<article class="post no-sidebar"><p>Story {i}</p></article>' for i in range(8)]]) == [
        f"Story {i}" for i in range(8)]


def test_valid_markup_that_leaves_end_tags_out():
    items = "".join(f"<li>item {i}" for i in range(1500))
    rows = "".join(f"<tr><td>cell {i}<td>next" for i in range(600))
    page = f"<article><p>Before<ul>{items}</ul><table>{rows}</table><dl><dt>term<dd>meaning<dt>other</dl><p>After</article>"
    want = " ".join(["Before", *[f"item {i}" for i in range(1500)], *[f"cell {i} next" for i in range(600)], "term meaning other After"])
    assert extracted([page]) == [want]


def test_deep_nesting_and_unclosed_tags_take_linear_time():
    deep = "<div>" * 20_000 + "<p>Deep story" + "</div>" * 20_000
    assert extracted([deep, deep]) == ["Deep story"] * 2
    start = time.process_time()
    extracted(["<p>Text</p>" + '<a title="' * 50_000, "<p>Text</p>" + "<b " * 50_000])
    assert time.process_time() - start < 5


def test_quotes_in_attributes():
    assert extracted(["<p title=Bob's>Hello there</p><p>It's on</p>"]) == ["Hello there It's on"]
    assert extracted(['<p class="x"">One</p><p data-a = "1 > 0">Two</p>']) == ["One Two"]


def test_form_around_the_page():
    pages = [f'<body><form action="/"><input name="q"><h1>Title {i}</h1><article><p>Story {i}</p></article><form><p>Comment {i}</p></form></form></body>'
             for i in range(6)]
    assert extracted(pages) == [f"Title {i} Story {i}" for i in range(6)]
