"""Extract links from HTML that is not well-formed, which Spark's XML functions reject.

Scanning stops at the target node, and attributes are parsed for only a few candidate tags. This is
several times faster than ``html.parser``, which the tests use as the reference implementation.
"""

import re
import sys
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML void elements, which have no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | </(?P<ends>[a-z][^\s/>]*+)[^>]*+>?
    | <(?P<starts>(?P<code>script|style)(?=[\s/>])|[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)
        (?P<complete>>)?
        (?(code).*?(?=</(?P=code)[\s/>]|\Z))
    | <[!?/][^>]*>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def extract_child_link(page: Column | str, css_class: str, position: int) -> Column:
    """Return the ``href`` of the nth child node of the first element whose class is ``css_class``.

    ``position`` is 1-based and counts element, comment and text nodes. The result is null if the
    element, the child or the attribute is missing.
    """
    classes = css_class.split()

    @F.arrow_udf("string")
    def find_links(pages: pa.Array) -> pa.Array:
        links = [
            _find_link(html or "", classes, position) for html in pages.to_pylist()
        ]
        return pa.array(links, pa.string())

    return find_links(page)


def _find_link(html: str, classes: list[str], position: int) -> str | None:
    open_tags = []
    parent_depth = -1
    child_count = 0
    text_start = 0
    for token in _MARKUP.finditer(html):
        end_tag, start_tag, _, attributes, closing_bracket = token.groups("")
        if len(open_tags) == parent_depth:
            child_count += token.start() > text_start
            if not end_tag and child_count + 1 == position:
                return _get_attribute(attributes, "href") if closing_bracket else None
            child_count += not end_tag
        text_start = token.end()

        tag = (start_tag or end_tag).lower()
        if start_tag:
            if parent_depth < 0 and (classes[0] in attributes or "&#" in attributes):
                if (_get_attribute(attributes, "class") or "").split() == classes:
                    parent_depth = len(open_tags) + 1
            if tag not in VOID_TAGS and not _is_self_closing(attributes):
                open_tags.append(tag)
        elif tag in reversed(open_tags):
            while open_tags.pop() != tag:
                pass
        if child_count >= position or len(open_tags) < parent_depth:
            break
    return None


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    return unescape(values[attribute_name]) if attribute_name in values else None


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub(" ", attributes).endswith("/")


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
