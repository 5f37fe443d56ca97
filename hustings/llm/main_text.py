"""Extract the main text of web pages with a random field over their DOM trees.

Each node is classified as content, boilerplate or frame (an element that wraps both the article and
other nodes). Parent-child potentials let evidence anywhere in a page influence every block, and one
upward and one downward pass of sum-product message passing give each block's exact marginal.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import run_offsets
from hustings.llm.batches import make_text_udf
from hustings.llm.page_trees import TAGS, TEXT, Hint, PageTrees
from hustings.llm.random_fields import Forest, RandomField, fit_random_field

_FRAME, _CONTENT, _FURNITURE = range(3)
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
_SHARE_EDGES = (0.001, 0.05, 0.15, 0.3, 0.5, 0.7, 0.95)
_LENGTH_EDGES = (1, 10, 30, 80, 200, 500, 1500)
# Exclusive upper bound on feature values, used to give each feature column its own index range.
_VALUES = 2 * len(TAGS)


def train_extractor(labelled_pages: Iterable[tuple[str, str]]) -> RandomField:
    """Fit the random field to ``(html, main_text)`` pairs, with one text block per line."""
    labelled_pages = list(labelled_pages)
    trees = PageTrees(html for html, _ in labelled_pages)
    forest = _build_feature_forest(trees)
    labels = _node_labels(trees, [text or "" for _, text in labelled_pages])
    return fit_random_field(
        forest, labels, forest.features.shape[1] * _VALUES, state_count=3, steps=200
    )


def self_labelled_pages(
    pages: DataFrame, max_pages: int = 200
) -> list[tuple[str, str]]:
    """Sample up to ``max_pages`` pages for training and label those with exactly one ``article``.

    The article's text, excluding any parts marked as boilerplate, is used as the page's main text.
    """
    keyed_df = pages.select(F.xxhash64("page_id", "url").alias("key"), "html")
    sample_keys_df = keyed_df.select("key").distinct().orderBy("key").limit(max_pages)
    sample_df = (
        keyed_df.join(F.broadcast(sample_keys_df), "key")
        .groupBy("key")
        .agg(F.max("html"))
    )
    htmls = [html for _, html in sorted(sample_df.collect())]
    trees = PageTrees(htmls)
    is_article = trees.tagged("article")
    is_boilerplate = (
        _marked(trees)
        & trees.within(is_article)
        & (trees.below(trees.tagged("h1")) == 0)
    )
    texts = trees.joined(trees.within(is_article) & ~trees.within(is_boilerplate))
    has_one_article = trees.below(is_article)[trees.roots] == 1
    return [
        (html, text)
        for html, text, eligible in zip(htmls, texts, has_one_article)
        if eligible and text
    ]


def extract_main_text(pages: DataFrame, model: RandomField) -> DataFrame:
    """Add ``text``, the blocks of each full ``html`` page classified as content, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``br`` ends a block. Null or empty pages and pages with no
    content produce an empty string. Pages are processed independently, so duplicate rows and nulls
    in other columns are preserved, and empty input produces empty output. Existing ``text`` and
    ``n_chars`` columns are overwritten.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        trees = PageTrees(htmls.to_pylist())
        is_content = model.marginals(_build_feature_forest(trees))[:, _CONTENT] > 0.5
        return pa.array(trees.joined(is_content), pa.string())

    text = make_text_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _marked(trees: PageTrees) -> np.ndarray:
    return trees.tagged(*_BOILERPLATE_TAGS) | (trees.hints >= Hint.FURNITURE)


def _build_feature_forest(trees: PageTrees) -> Forest:
    """Build language-independent features from each node's markup, text and position.

    Positions are relative to the page's headline, its core (the element with the most unlinked text
    of its own) and its story (the smallest element containing the headline and other text). Each
    feature column encodes a cross of a few small integer values.
    """
    is_leaf = trees.tagged(TEXT)
    is_boilerplate = _marked(trees)
    lengths = np.fromiter(map(len, trees.texts), np.int64)
    unlinked_chars = np.rint(lengths * (1 - trees.linked)).astype(np.int64)
    is_landmark = (
        trees.tagged("article", "main") | (trees.hints == Hint.ARTICLE)
    ) & ~is_boilerplate
    outside_boilerplate = ~trees.within(is_boilerplate)
    is_headline = _find_headline(
        trees, unlinked_chars, outside_boilerplate, trees.within(is_landmark)
    )
    own_chars = _attribute_unlinked_text(trees, unlinked_chars)
    is_core = _flag_best_nodes(
        trees, own_chars > 0, own_chars, trees.within(is_landmark), outside_boilerplate
    )
    is_story_candidate = (trees.below(is_headline) > 0) & (
        trees.below(unlinked_chars * ~trees.within(is_headline)) > 0
    )
    is_story = _flag_best_nodes(trees, is_story_candidate, trees.depths)

    def bucketize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.digitize(numerator / np.maximum(denominator, 1), _SHARE_EDGES)

    parents = np.maximum(trees.parents, 0)
    is_container = trees.tagged("div", "section", "article", "td")
    node_type = np.select([is_leaf, is_boilerplate, is_container], [0, 1, 2], 3)
    to_headline, to_core, to_story = (
        _relative_position(trees, mask) for mask in (is_headline, is_core, is_story)
    )
    to_landmark = np.select(
        [is_landmark, trees.below(is_landmark) > 0, trees.within(is_landmark)],
        [0, 1, 2],
        3 + (trees.per_page(is_landmark & outside_boilerplate) > 0),
    )
    has_parent = trees.depths > 0
    child_counts = np.bincount(parents, has_parent, len(node_type))
    child_element_counts = np.bincount(parents, has_parent & ~is_leaf, len(node_type))
    parent_has_paragraph = (
        np.bincount(parents, trees.tagged("p"), len(node_type))[parents] > 0
    )
    feature_columns = [
        2 * trees.tags + (to_headline == 1),
        6 * trees.hints + to_headline,
        8 * node_type
        + bucketize_ratio(trees.below(lengths - unlinked_chars), trees.below(lengths)),
        8 * node_type + np.digitize(trees.below(lengths), _LENGTH_EDGES),
        8 * node_type
        + bucketize_ratio(trees.below(unlinked_chars), trees.per_page(unlinked_chars)),
        8 * node_type + bucketize_ratio(own_chars, trees.below(unlinked_chars)),
        5 * node_type + to_landmark,
        30 * outside_boilerplate + 5 * to_headline + to_landmark,
        6 * node_type + to_headline,
        6 * node_type + to_core,
        6 * node_type + to_story,
        8 * to_story
        + np.digitize(
            trees.per_page(unlinked_chars * trees.within(is_story)), _LENGTH_EDGES
        ),
        4 * to_story
        + np.minimum(trees.per_page(trees.tagged("p") & trees.within(is_story)), 3),
        36 * is_container + 6 * to_story + to_core,
        16 * node_type
        + 4 * np.digitize(child_counts, (2, 3, 6))
        + np.digitize(child_element_counts, (1, 2, 4)),
        8 * node_type
        + (4 * parent_has_paragraph + 2 * is_core[parents] + is_story[parents])
        * has_parent,
    ]
    features = np.column_stack(feature_columns) + _VALUES * np.arange(
        len(feature_columns)
    )
    return Forest(features, trees.parents, trees.depths)


def _find_headline(
    trees: PageTrees,
    unlinked_chars: np.ndarray,
    outside_boilerplate: np.ndarray,
    in_landmark: np.ndarray,
) -> np.ndarray:
    """Flag each page's most likely headline, which, unlike a site name, precedes unlinked text."""
    leaves = np.flatnonzero(trees.tagged(TEXT))
    precedes_text = np.append(trees.linked[leaves] < 0.5, False)[
        np.searchsorted(leaves, trees.ends)
    ]
    is_h1 = trees.tagged("h1")
    eligible = (
        is_h1 & in_landmark
        | trees.tagged("h1", "h2") & outside_boilerplate & precedes_text
    )
    return _flag_best_nodes(
        trees,
        eligible,
        is_h1 * trees.below(unlinked_chars),
        outside_boilerplate,
        in_landmark,
        is_h1,
    )


def _attribute_unlinked_text(
    trees: PageTrees, unlinked_chars: np.ndarray
) -> np.ndarray:
    """Sum unlinked characters by each leaf's parent, or grandparent if the leaf has no siblings."""
    leaves = np.flatnonzero(unlinked_chars)
    containers = trees.parents[leaves]
    containers = np.where(
        trees.ends[containers] - containers == 2, trees.parents[containers], containers
    )
    containers = np.where(containers < 0, trees.parents[leaves], containers)
    return np.bincount(containers, unlinked_chars[leaves], len(unlinked_chars))


def _flag_best_nodes(
    trees: PageTrees, eligible: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag each page's eligible node with the highest ``sort_keys``; the last key is primary."""
    nodes = np.flatnonzero(eligible)[::-1]
    nodes = nodes[np.lexsort([key[nodes] for key in (*sort_keys, trees.pages)])]
    is_best = np.zeros(len(eligible), bool)
    is_best[nodes[run_offsets(trees.pages[nodes])[1:] - 1]] = True
    return is_best


def _relative_position(trees: PageTrees, is_reference: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to its page's reference node as an integer from 0 to 5.

    Either the page has no reference node (0), or the node is or contains it (1), is inside it (2),
    precedes it (3), is a following sibling (4), or follows it elsewhere in the page (5).
    """
    indices = np.arange(len(is_reference))
    contains_reference = trees.below(is_reference) > 0
    is_sibling = contains_reference[trees.parents] & (
        trees.depths == trees.per_page(is_reference * trees.depths)
    )
    is_before = indices < trees.per_page(is_reference * indices)
    conditions = [
        trees.per_page(is_reference) == 0,
        contains_reference,
        trees.within(is_reference),
        is_before,
        is_sibling,
    ]
    return np.select(conditions, range(len(conditions)), len(conditions))


def _node_labels(trees: PageTrees, main_texts: list[str]) -> np.ndarray:
    """Match the lines of each main text to leaves in order, and label elements by their leaves."""
    unmatched_lines = [text.split("\n")[::-1] for text in main_texts]
    is_content = np.zeros(len(trees.tags), bool)
    for leaf in np.flatnonzero(trees.tagged(TEXT)):
        lines = unmatched_lines[trees.pages[leaf]]
        if lines and lines[-1] == trees.texts[leaf]:
            is_content[leaf] = bool(lines.pop())
    content_counts = trees.below(is_content)
    has_all_content = (
        (content_counts > 0)
        & (content_counts == trees.per_page(is_content))
        & ~is_content
    )
    return np.select(
        [content_counts == 0, trees.below(has_all_content) > 1],
        [_FURNITURE, _FRAME],
        _CONTENT,
    )
