"""Tests comparing link extraction with a tree built by ``html.parser`` on synthetic, messy HTML."""

import random
from dataclasses import dataclass, field
from html.parser import HTMLParser

from hustings.functions.markup import VOID_TAGS, extract_child_link
from tests.support import assert_rows, make_df

FRAGMENTS = [
    *['<div class="a b">', "<SPAN id=1 CLASS=' a\tb '>", '<p class="&#97; b">'] * 2,
    *[
        '<div class="a b c">',
        "<div>",
        "</div>",
        "</DIV >",
        "<span>",
        "</span>",
        "<p>",
        "</p>",
    ],
    *[
        '<a href="{}">',
        "<A title='>' HREF='{}&amp;x'>",
        "<a href={}/>",
        '<img href="{}"/>',
    ]
    * 2,
    *["<a title=\"href='no'\">", "<i data-x='<div class=\"a b\">'>", "</i>"],
    *["</a>"] * 3,
    *[
        "<br>",
        "</br>",
        "<hr/>",
        "<b/>",
        "\n",
        "text",
        "1 < 2 &gt; 0",
        "<!DOCTYPE html>",
        "<?pi?>",
    ],
    '<!-- <div class="a b"> -->',
    "<script>\"<div class='a b'></div></scripts>\"</SCRIPT>",
    "<style media=all>a > b</style>",
]


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path, self.elements = [Node("root")], []

    def handle_starttag(self, tag, attrs):
        self.elements.append(Node(tag, dict(attrs)))
        self.path[-1].children.append(self.elements[-1])
        if tag not in VOID_TAGS:
            self.path.append(self.elements[-1])

    def handle_endtag(self, tag):
        self.path[-1].children.append(Node("end of text"))
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        siblings = self.path[-1].children
        if not siblings or siblings[-1].tag != "text":
            siblings.append(Node("text"))

    def handle_comment(self, data):
        self.path[-1].children.append(Node("comment"))

    handle_decl = handle_pi = handle_comment


def get_third_child_link(html: str) -> str | None:
    parser = TreeBuilder()
    parser.feed(html)
    parser.close()
    for element in parser.elements:
        if element.attributes.get("class", "").split() == ["a", "b"]:
            children = [
                child for child in element.children if child.tag != "end of text"
            ]
            return children[2].attributes.get("href") if len(children) > 2 else None
    return None


def test_extract_child_link_matches_reference_parser(spark):
    rng = random.Random(1)
    pages = [
        "".join(
            fragment.format(index)
            for index, fragment in enumerate(rng.choices(FRAGMENTS, k=25))
        )
        for _ in range(10_000)
    ]
    expected = [(page, get_third_child_link(page)) for page in pages]
    assert sum(link is not None for _, link in expected) > 500
    pages_df = make_df(spark, "page string", zip(pages))
    assert_rows(pages_df.select("page", extract_child_link("page", "a b", 3)), expected)


def test_extract_child_link_handles_long_and_truncated_pages(spark):
    target = '<div class="a b"><br><br><a href="hit">'
    pages = ["<p>filler</b>" * 3000 + target, "<a <a " * 100_000, target[:-1]]
    pages_df = make_df(spark, "page string", zip(pages))
    assert_rows(
        pages_df.select(extract_child_link("page", "a b", 3)), zip(["hit", None, None])
    )
