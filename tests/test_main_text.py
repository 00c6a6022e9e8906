"""Finding the story of pages that don't mark it. All pages are made up for the tests."""

import pytest

from lexispark.functions import html

STORY = [
    "The river rose by two metres during the night, and the lower bridge was closed before dawn.",
    "Nobody was hurt.",
    "Engineers expect the water to fall by the weekend, though more rain is forecast for the hills in the north.",
    "The town had rebuilt the bridge only last year, after a flood that carried away its middle arch.",
]
MENU = "".join(f"<li><a href='/{w}'>{w.title()}</a></li>" for w in "home world politics science sports weather".split())
RELATED = "".join(f"<li><a href='/r{i}'><div>Older story number {i} about rivers</div><span>and bridges</span></a></li>" for i in range(6))


def paragraphs(lines, tag="p"):
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines)


PAGES = {
    "menus on both sides": f"<body><ul>{MENU}</ul><div id=c>{paragraphs(STORY)}</div><ul>{MENU}</ul><p>All rights reserved.</p></body>",
    "menu of bare links": f"<body><div>{MENU.replace('li', 'span')}</div>{paragraphs(STORY)}<div>{MENU.replace('li', 'span')}</div></body>",
    "list of links within": f"<body>{paragraphs(STORY[:3])}<ul><li><a href=r>An older story</a></li></ul>{paragraphs(STORY[3:])}</body>",
    "cards after the story": f"<body><div>Advertisement</div>{paragraphs(STORY)}<div>{RELATED}</div><p>Subscribe to our letter for more news.</p></body>",
    "unclosed paragraphs": f"<body><UL>{MENU}</UL>{''.join('<P class=x>' + line for line in STORY)}<ul>{MENU}</ul>",
    "text in plain blocks": f"<html><div>{MENU}</div>{paragraphs([STORY[0], STORY[2], STORY[3]], 'div')}<div>{MENU}</div></html>",
    "links within sentences": f"<body><ul>{MENU}</ul>{paragraphs(STORY).replace('bridge', '<a href=x>bridge</a>')}<ul>{MENU}</ul></body>",
}


@pytest.mark.parametrize("name", PAGES)
def test_story_without_menus(spark, name):
    text = spark.createDataFrame([(PAGES[name],)], "html string").select(html.article_text("html")).first()[0]
    want = [line for line in STORY if not (name == "text in plain blocks" and line == STORY[1])]
    assert text.split("\n") == want


def test_pages_without_a_story_stay_whole(spark):
    pages = ["<body><p>Not found</p><a href=/>Home</a></body>", "", None, "<p>\x01odd\x02</p>", "<a href=x>never closed"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    got = dict(rows.select("i", html.article_text("html")).collect())
    assert got == {0: "Not found\nHome", 1: "", 2: None, 3: "odd", 4: "never closed"}


def test_a_marked_article_is_taken_as_it_is(spark):
    page = f"<body>{paragraphs(STORY)}<article><h1>Title</h1><p>Short.</p></article></body>"
    assert spark.createDataFrame([(page,)], "html string").select(html.article_text("html")).first()[0] == "Title\nShort."
