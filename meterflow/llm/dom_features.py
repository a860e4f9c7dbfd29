"""Markup, text and position features of DOM nodes for the content extraction model."""

import re

import numpy as np

from meterflow.llm.dom import ROLES, DomForest

# Phrases that are typical of short notices, ads and comment headers.
_BOILERPLATE_PHRASES = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|newsletter|sign up|log in|advertisement|sponsored"
    "|comments|reply|read more|share this|wrote:|says:"
)
_SHORT_BLOCK_CHARS = 200


def _log_scale_length(n_chars: np.ndarray) -> np.ndarray:
    """Log-scale a length and clip it at 1, so that very long blocks are not outliers."""
    return np.minimum(np.log1p(n_chars) / 7, 1)


def _mark_best_node_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return a mask of each page's top-scoring node (first on ties), if its score is positive."""
    best_nodes = np.lexsort((-scores, forest.page))[forest.roots]
    mask = np.zeros(len(scores), bool)
    mask[best_nodes] = scores[best_nodes] > 0
    return mask


def _placed(forest: DomForest, is_anchor: np.ndarray) -> list[np.ndarray]:
    """Return position masks relative to each page's anchor node.

    The masks are, in order: self, ancestor, descendant, preceding and following.
    """
    contains_anchor = forest.below(is_anchor) > 0
    in_anchor = forest.within(is_anchor)
    anchors_seen = np.cumsum(is_anchor)
    is_after = anchors_seen > (anchors_seen - is_anchor)[forest.roots][forest.page]
    is_disjoint = (
        contains_anchor[forest.roots][forest.page] & ~contains_anchor & ~in_anchor
    )
    return [
        is_anchor,
        contains_anchor & ~is_anchor,
        in_anchor & ~is_anchor,
        is_disjoint & ~is_after,
        is_disjoint & is_after,
    ]


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per node and values in [0, 1]."""
    subtree_sum = forest.below
    parent = np.maximum(forest.parent, forest.roots[forest.page])
    is_text = forest.has_role("text")
    texts = forest.texts

    def page_fraction(values: np.ndarray) -> np.ndarray:
        totals = subtree_sum(values)
        return totals / np.maximum(totals[forest.roots][forest.page], 1)

    n_chars = np.fromiter(map(len, texts), np.int64, len(texts))
    non_link_chars = n_chars - forest.linked
    n_blocks = np.maximum(subtree_sum(is_text), 1)
    is_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in texts], bool
    )
    has_boilerplate_phrase = [
        0 < len(t) < _SHORT_BLOCK_CHARS and bool(_BOILERPLATE_PHRASES.search(t.lower()))
        for t in texts
    ]

    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    is_headline = forest.has_role("headline")
    is_semantic_main = forest.has_role("article", "main")
    is_wrapper = (subtree_sum(is_headline | forest.has_role("main")) > 0) & (
        page_fraction(non_link_chars) > 0.5
    )
    is_wrapper |= page_fraction(non_link_chars) == 1
    has_boilerplate_markup = forest.has_role(
        "menu", "header", "footer", "aside", "form"
    )
    has_boilerplate_markup |= forest.bad_name > 0
    in_content_markup = forest.within(is_semantic_main | (forest.good_name > 0))
    is_title_block = in_content_markup & (subtree_sum(is_headline) > 0)
    is_likely_boilerplate = has_boilerplate_markup & ~is_wrapper & ~is_title_block
    content_chars = np.where(forest.within(is_likely_boilerplate), 0, non_link_chars)

    is_paragraph_or_heading = forest.has_role("paragraph", "headline", "heading")
    container = np.where(is_paragraph_or_heading[parent], parent[parent], parent)
    container_chars = np.bincount(container, content_chars, len(content_chars))
    is_main_headline = _mark_best_node_per_page(
        forest, is_headline * (subtree_sum(content_chars) + subtree_sum(n_chars) / 100)
    )
    is_body_text = ~forest.within(is_headline) & (is_sentence | (content_chars > 80))
    has_headline_and_body = (subtree_sum(is_main_headline) > 0) & (
        subtree_sum(content_chars * is_body_text) > 0
    )

    link_density = subtree_sum(forest.linked) / np.maximum(subtree_sum(n_chars), 1)
    is_box = forest.has_role("box", "article", "item")
    is_record = (
        is_box
        & (subtree_sum(is_text) > 1)
        & (subtree_sum(forest.has_role("heading", "headline")) == 0)
    )
    n_child_records = np.bincount(parent, is_record, len(parent))
    n_child_boxes = np.bincount(parent, is_box, len(parent))
    in_article = forest.within(forest.has_role("article"))
    page_has_article = (
        page_fraction(content_chars * in_article)[forest.roots][forest.page] > 0
    )
    story_position_masks = _placed(
        forest,
        _mark_best_node_per_page(forest, has_headline_and_body * (forest.depth + 1)),
    )
    comment_thread_signals = [
        container_chars == 0,
        n_child_boxes > 0,
        n_child_boxes > 1,
        n_child_records > 0,
    ]
    features = [
        *(forest.role == role for role in range(len(ROLES))),
        *(
            forest.bad_name,
            forest.good_name,
            is_likely_boilerplate,
            has_boilerplate_markup & is_title_block,
        ),
        subtree_sum(is_semantic_main) > is_semantic_main,
        *(in_article, page_has_article & ~in_article & is_text),
        *(
            link_density,
            link_density * is_box,
            link_density > 0.8,
            subtree_sum(n_chars) == 0,
        ),
        *(
            _log_scale_length(subtree_sum(non_link_chars)),
            _log_scale_length(subtree_sum(non_link_chars) / n_blocks),
        ),
        *(
            page_fraction(non_link_chars),
            page_fraction(content_chars),
            container_chars / np.maximum(subtree_sum(non_link_chars), 1),
        ),
        *(
            subtree_sum(is_sentence) / n_blocks,
            subtree_sum(np.array(has_boilerplate_phrase, bool)) / n_blocks,
        ),
        np.minimum(subtree_sum(forest.controls) / n_blocks, 1),
        *(n_child_records > 1, is_record & (n_child_records[parent] > 1)),
        *_placed(forest, _mark_best_node_per_page(forest, container_chars)),
        *_placed(forest, is_main_headline),
        *story_position_masks,
        # Nodes after the main story are either a continuation of it or a comment thread.
        *(
            story_position_masks[-1] & is_box & signal
            for signal in comment_thread_signals
        ),
    ]
    return np.array(features, np.float32).T
