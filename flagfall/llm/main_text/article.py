"""Extract a page's article using its DOM structure and how often its text repeats across the host.

Repetition alone is not enough: reader comments and rotating ads are unique, while articles quote each other and get
republished. Extraction is therefore first restricted to the element containing the page-specific text. Within it, a
block styled like the article's prose is boilerplate only if it appears on most similar pages. Any other block is
boilerplate if it appears on at least two.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from flagfall.llm.main_text.markup import PROSE_TAGS
from flagfall.llm.main_text.outline import NUMBER_PATTERN, OutlineNode, Outline
from flagfall.llm.support.arrays import find_true_runs

# Pages are treated as duplicates of one article if they share their longest block and it has at least this many words.
MIN_ARTICLE_WORDS = 30
# Fraction of the page-specific text that the article element must contain, with and without explicit content markup.
DECLARED_SHARE, INFERRED_SHARE = 0.15, 0.35
MAX_LINK_DENSITY = 0.8


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for detecting repeated text and templates.

    An n-gram of ``min_tokens`` tokens is repeated if it appears on two pages of a host, regardless of host size.
    It is template text if it appears on at least ``min_template_pages`` pages that make up ``template_share`` of the
    host's pages, or of those with the same layout and element signature. A whole block counts as repeated or template
    text if such n-grams cover ``covered_share`` of its words.
    """

    min_tokens: int = 8
    template_share: float = 0.7
    min_template_pages: int = 5
    covered_share: float = 0.8


def extract_article_text(
    page: Outline,
    host_counts: list[np.ndarray],
    host_pages: int,
    thresholds: RepetitionThresholds,
    context_counts: list[np.ndarray] | None = None,
) -> str:
    """Return the article's text with boilerplate removed, joined by spaces.

    ``host_counts`` holds, for each word of each block, the highest page count of any repeated n-gram covering it, or 0.
    ``context_counts`` holds the same counts within the block's context (page layout and element signature), limited
    to n-grams that appear on at least ``template_share`` of the pages with that context.
    """
    if not page.blocks:
        return ""
    context_counts = context_counts or list(map(np.zeros_like, host_counts))
    # Treat a layout's template text as if it appeared on every page of the host, since neither is page-specific.
    effective_counts = [
        np.where(in_context >= thresholds.min_template_pages, host_pages, in_host)
        for in_host, in_context in zip(host_counts, context_counts)
    ]
    # Weight each block by its unlinked words, discounted by host frequency. Duplicate blocks count once per page.
    occurrences = Counter(block.text for block in page.blocks)
    weights = [
        (len(counts) - int(counts.sum()) / (host_pages + 1))
        * (1 - block.linked_share)
        / occurrences[block.text]
        for block, counts in zip(page.blocks, effective_counts, strict=True)
    ]
    block_nodes = [page.boxes[block.box] for block in page.blocks]
    headline_parents = (
        node.parent
        for node, counts in zip(block_nodes, effective_counts)
        if node.tag == "h1" and counts.max() <= host_pages / 2
    )
    root = _find_article_node(page, weights, next(headline_parents, None))
    subtree = {root}
    for node_id, node in enumerate(page.boxes):
        if node.parent in subtree:
            subtree.add(node_id)
    block_ids = [i for i, block in enumerate(page.blocks) if block.box in subtree]

    def is_mostly_covered(covered: np.ndarray) -> bool:
        return int(np.count_nonzero(covered)) >= thresholds.covered_share * len(covered)

    longest_block_counts = max((host_counts[i] for i in block_ids), key=len)
    num_copies = (
        np.sort(longest_block_counts)[len(longest_block_counts) // 2]
        if len(longest_block_counts) >= MIN_ARTICLE_WORDS
        else 0
    )
    min_context_count = max(thresholds.min_template_pages, num_copies + 1)
    min_host_count = max(min_context_count, thresholds.template_share * host_pages)
    non_prose_ids = (i for i in block_ids if block_nodes[i].signature not in PROSE_TAGS)
    unique_non_prose_ids = [
        i for i in non_prose_ids if not is_mostly_covered(host_counts[i] > num_copies)
    ]
    prose_signatures = PROSE_TAGS | {
        block_nodes[i].signature
        for i in [*unique_non_prose_ids, max(block_ids, key=weights.__getitem__)]
    }
    if not page.boxes[root].is_content:
        unlinked_ids = (
            i
            for i, block in enumerate(page.blocks)
            if block.linked_share <= MAX_LINK_DENSITY
        )
        unique_block_ids = [
            i
            for i in unlinked_ids
            if not is_mostly_covered(host_counts[i] > num_copies)
        ]
        block_ids = _expand_to_siblings(page, subtree, block_ids, unique_block_ids)
        prose_signatures |= {
            block_nodes[i].signature
            for i in set(unique_block_ids).intersection(block_ids)
        }

    text_parts = []
    for block_id in block_ids:
        text, _, link_density = page.blocks[block_id]
        is_link_list = (
            link_density > MAX_LINK_DENSITY and not page.boxes[root].is_content
        )
        is_candidate = block_nodes[block_id].tag == "h1" or (
            block_nodes[block_id].signature in prose_signatures and not is_link_list
        )
        in_template = (host_counts[block_id] >= min_host_count) | (
            context_counts[block_id] >= min_context_count
        )
        if is_candidate and not is_mostly_covered(in_template):
            text_parts += _remove_repeated_runs(
                text, in_template, thresholds.min_tokens
            )
    return " ".join(text_parts)


def _find_article_node(
    page: Outline, weights: list[float], headline_parent: int | None
) -> int:
    """Find the innermost node marked as content with enough page-specific text, preferably enclosing the headline.

    Fall back to the smallest node with enough text that encloses the headline or, without one, the most paragraph
    text. The fallback may cover only part of the article; :func:`_expand_to_siblings` finds the rest.
    """
    subtree_weights = [0.0] * len(page.boxes)
    child_weights = [0.0] * len(page.boxes)
    for block, weight in zip(page.blocks, weights, strict=True):
        subtree_weights[block.box] += weight
        child_weights[page.boxes[block.box].parent or 0] += weight
    for node_id in range(len(page.boxes) - 1, 0, -1):
        subtree_weights[page.boxes[node_id].parent] += subtree_weights[node_id]

    ancestors = [
        (
            child_weights.index(max(child_weights))
            if headline_parent is None
            else headline_parent
        )
    ]
    while ancestors[-1]:
        ancestors.append(page.boxes[ancestors[-1]].parent)
    content_ids = {
        i
        for i, node in enumerate(page.boxes)
        if node.is_content and subtree_weights[i] > DECLARED_SHARE * subtree_weights[0]
    }
    if content_ids:
        return next(
            (node_id for node_id in ancestors if node_id in content_ids),
            max(sorted(content_ids), key=subtree_weights.__getitem__),
        )
    return next(
        node_id
        for node_id in ancestors
        if subtree_weights[node_id] >= INFERRED_SHARE * subtree_weights[0]
    )


def _expand_to_siblings(
    page: Outline, subtree: set[int], block_ids: list[int], unique_block_ids: list[int]
) -> list[int]:
    """Extend the ``block_ids`` of ``subtree`` to a contiguous range covering all siblings that continue the article.

    A sibling of the subtree's root, or of one of its ancestors, continues the article if it contains a block from
    ``unique_block_ids`` that is styled like the article: every element on the path to that block either has no CSS
    classes or shares one with the article. ``<section>`` elements match regardless of their classes.
    """
    ancestors = [min(subtree)]
    while ancestors[-1]:
        ancestors.append(page.boxes[ancestors[-1]].parent)
    article_nodes = subtree.union(ancestors)
    article_classes = set().union(
        *(_get_css_classes(page.boxes[node_id]) for node_id in article_nodes)
    )
    matching_nodes = set(article_nodes)
    sibling_roots = {}
    for node_id, node in enumerate(page.boxes):
        if node_id not in article_nodes:
            sibling_roots[node_id] = sibling_roots.get(node.parent, node_id)
            if node.parent in matching_nodes and (
                node.tag in ("section", node.signature)
                or _get_css_classes(node) & article_classes
            ):
                matching_nodes.add(node_id)
    matching_siblings = {
        sibling_roots[node_id]
        for node_id in {page.blocks[i].box for i in unique_block_ids}
        & matching_nodes - article_nodes
    }
    expanded_ids = block_ids + [
        i
        for i, block in enumerate(page.blocks)
        if sibling_roots.get(block.box) in matching_siblings
    ]
    expanded_ids += [i for i in unique_block_ids if page.blocks[i].box in article_nodes]
    return list(range(min(expanded_ids), max(expanded_ids) + 1))


def _get_css_classes(node: OutlineNode) -> set[str]:
    return set(NUMBER_PATTERN.sub("0", node.signature).split(".")[1:])


def _remove_repeated_runs(text: str, covered: np.ndarray, min_length: int) -> list[str]:
    """Remove runs of at least ``min_length`` words flagged in ``covered`` and return the remaining text parts."""
    if not covered.any():
        return [text]
    words = text.split(" ")
    kept_words = []
    prev_end = 0
    for start, end in zip(*find_true_runs(covered), strict=True):
        if end - start >= min_length:
            kept_words += words[prev_end:start]
            prev_end = end
    return kept_words + words[prev_end:]
