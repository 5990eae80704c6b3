"""Compact representation of a parsed page: the text blocks not marked as boilerplate, and their enclosing elements."""

import json
import re
from typing import NamedTuple

from xxhash import xxh64_intdigest

from flagfall.llm.main_text.markup import (
    PROSE_CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    TextBlock,
    parse_page,
)

NUMBER_PATTERN = re.compile(r"[0-9]+")
CONTENT_TAGS = PROSE_TAGS | PROSE_CONTAINER_TAGS


class OutlineNode(NamedTuple):
    """An element of the outline. ``parent`` indexes an earlier node in ``Outline.boxes``, or is None for the root."""

    parent: int | None
    tag: str
    signature: str
    is_content: bool


class Block(NamedTuple):
    text: str
    box: int
    linked_share: float


class Outline(NamedTuple):
    """A page's nodes and text blocks. Pages with the same kinds of elements around their text share a ``layout`` hash."""

    boxes: list[OutlineNode]
    blocks: list[Block]
    layout: int

    @classmethod
    def of(cls, html: str) -> "Outline":
        elements, blocks = parse_page(html)
        boilerplate = _find_boilerplate(elements)
        blocks = [block for block in blocks if block.element not in boilerplate]
        required_elements = {block.element for block in blocks}
        for element in reversed(elements):
            if element in required_elements:
                required_elements.add(element.parent)
        node_ids = {
            element: node_id
            for node_id, element in enumerate(
                filter(required_elements.__contains__, elements)
            )
        }
        return cls(
            [
                OutlineNode(
                    node_ids.get(element.parent),
                    element.tag,
                    element.signature,
                    element.is_content,
                )
                for element in node_ids
            ],
            [
                Block(text, node_ids[element], link_density)
                for text, element, link_density in blocks
            ],
            _hash_layout(elements, boilerplate, blocks),
        )

    @classmethod
    def from_json(cls, text: str) -> "Outline":
        nodes, blocks, layout = json.loads(text)
        return cls(
            list(map(OutlineNode._make, nodes)), list(map(Block._make, blocks)), layout
        )

    def to_json(self) -> str:
        return json.dumps(self, ensure_ascii=False, separators=(",", ":"))


def _hash_layout(
    elements: list[Element], boilerplate: set[Element], blocks: list[TextBlock]
) -> int:
    """Hash the page's distinct element signatures, with numbers normalized. Exclude elements that vary by article:
    plain prose tags, and descendants of boilerplate or of the longest block's container.
    """
    body = (
        max(blocks, key=lambda block: len(block.text)).element.parent
        if blocks
        else None
    )
    while body and body.signature in CONTENT_TAGS:
        body = body.parent
    excluded_parents = {body, *boilerplate}
    layout_signatures = set()
    for element in elements:
        if element.parent in excluded_parents:
            excluded_parents.add(element)
        elif element.block_holder is None:
            layout_signatures.add(element.signature)
    return xxh64_intdigest(
        " ".join(
            sorted(
                {
                    NUMBER_PATTERN.sub("0", signature)
                    for signature in layout_signatures - CONTENT_TAGS
                }
            )
        ).encode()
    )


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the boilerplate elements, exempting content wrappers and the headings in an article's header."""
    main_ancestors, content_ancestors = set(), set()
    for element in reversed(elements):
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)
        if element.is_content or element.tag == "h1" or element in content_ancestors:
            content_ancestors.add(element.parent)

    boilerplate = set()
    in_content = set()
    in_article_header = set()
    for element in elements:
        is_wrapper = element in main_ancestors or (
            element.tag == "form" and element in content_ancestors
        )
        is_article_header = element.parent in in_content and element.furniture == {
            "header"
        }
        if element.parent in boilerplate or (
            element.furniture and not is_wrapper and not is_article_header
        ):
            boilerplate.add(element)
        if is_article_header or element.parent in in_article_header:
            in_article_header.add(element)
        if element.is_content or element.parent in in_content:
            in_content.add(element)
    return boilerplate | {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }
