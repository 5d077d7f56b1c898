"""Main text extraction from web pages using tag-path ratios.

Pages are generated from templates, so blocks with the same root-to-leaf tag path have the same role. For
each path, the text and punctuation per block are combined into one score (based on Wu et al., "Web News
Extraction via Path Ratios", 2013). The top-scoring path is the article's core. Smoothing propagates its
score to nearby paths, which recovers headings, lists and quotations that are too short to qualify on
their own. A threshold then selects whole paths.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthbook.llm.documents import apply_text_udf, with_struct_fields
from hearthbook.llm.html_blocks import (
    FLOW_TAGS,
    HEADINGS,
    Element,
    Page,
    TextBlock,
    parse_page,
)
from hearthbook.operators.scaling import ensure_parallelism

# Tags, ARIA roles and class or id tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer address menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot "
    "sidebar side aside rail widget related recommended trending teaser share sharing social "
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login copyright disclaimer "
    "comment comments reply replies respond responses discussion disqus".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。，、！？।،"

THRESHOLD = 0.5
# A path's score is multiplied by this factor for each container between it and the headline, up to two.
_HEADLINE_DISTANCE_DECAY = 0.25
# Fraction of the core's score propagated to a nested container in the article, for prose and non-prose content.
_INTO_PROSE, _INTO_BOX = 0.6, 0.25


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_container(element: Element) -> Element:
    """Return the nearest layout container. A table cell counts as one only when it contains other blocks."""
    return next(
        node
        for node in _iter_self_and_ancestors(element)
        if node.tag not in FLOW_TAGS or node.tag == "td" and node is not element
    )


def _remove_boilerplate(page: Page) -> list[TextBlock]:
    """Return the blocks not marked as boilerplate. Boilerplate keywords on the article's wrappers are ignored."""
    char_counts = Counter()
    landmark_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
        landmark_counts[element.parent] += landmark_counts[element] + (
            element.tag in ("h1", "main")
        )

    total_chars = char_counts[page.elements[0]]
    boilerplate = set()
    in_article = set()
    for element in page.elements[1:]:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        class_and_id = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
        tokens = {
            element.tag,
            *(token.lower() for token in _NAME_WORD.findall(class_and_id)),
        }
        has_keyword = (
            tokens & BOILERPLATE_WORDS
            or "form" in tokens
            or "header" in tokens
            and element not in in_article
        )
        is_wrapper = element.tag == "main" or (
            (
                landmark_counts[element]
                or element.tag == "form"
                and element.parent.parent is None
            )
            and 2 * char_counts[element] > total_chars
        )
        has_tag_or_role = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        if (
            element.parent in boilerplate
            or has_tag_or_role
            or has_keyword
            and not is_wrapper
        ):
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _find_headline(blocks: list[TextBlock], title: str) -> TextBlock | None:
    """Return the longest heading that matches the page title, falling back to the first ``h1`` without link text."""
    headings = [block for block in blocks if block.element.tag in HEADINGS]
    title_matches = [
        block
        for block in headings
        if title and (block.text in title or title in block.text)
    ]
    unlinked_h1s = (
        block
        for block in headings
        if block.element.tag == "h1" and not block.link_chars
    )
    longest = max(title_matches, key=lambda block: len(block.text), default=None)
    return (
        longest
        if longest and 3 * len(longest.text) > len(title)
        else next(unlinked_h1s, None)
    )


def _link_density(blocks: list[TextBlock]) -> float:
    return sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _score_tag_path(blocks: list[TextBlock]) -> float:
    """Score a tag path by its text and punctuation per block, scaled by its number of blocks.

    Blocks with separate parents, such as comments and teasers, are weighted lower than siblings.
    """
    text_ratio = sum(len(block.text) - block.link_chars for block in blocks) / len(
        blocks
    )
    text = "".join(block.text for block in blocks)
    punctuation_ratio = sum(map(text.count, _PUNCTUATION)) / len(blocks)
    num_parents = len({block.element.parent for block in blocks})
    return (
        text_ratio
        * math.sqrt(1 + punctuation_ratio)
        * len(blocks)
        / math.sqrt(num_parents)
    )


def _container_distances(page: Page, target: Element) -> dict[Element, int]:
    """Map each element to the number of container boundaries between it and ``target``."""
    distances, containers_exited = {}, 0
    for element in _iter_self_and_ancestors(target):
        distances[element] = containers_exited
        containers_exited += element is target or element.tag not in FLOW_TAGS
    for element in page.elements:
        if element not in distances:
            distances[element] = distances[element.parent] + (
                element.tag not in FLOW_TAGS
            )
    return distances


def _find_core_container(blocks: list[TextBlock]) -> Element:
    """Return the container with most of a path's text. A ``div`` with a single block is treated as a paragraph."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element.parent] += len(block.text)
    element = max(
        blocks, key=lambda block: (char_counts[block.element.parent], len(block.text))
    ).element
    is_paragraph = (
        element.tag == "div" and sum(block.element is element for block in blocks) == 1
    )
    return element.parent if is_paragraph else _find_container(element)


def _find_article_elements(
    page: Page, core: Element, headline: TextBlock | None
) -> dict[Element, int]:
    """Map each element of the article to its container depth relative to the core.

    The article is the core container, expanded to an enclosing ``article`` element or to include the headline.
    """
    ancestors = list(_iter_self_and_ancestors(core))
    headline_ancestors = (
        set(_iter_self_and_ancestors(headline.element)) if headline else set()
    )
    roots = [node for node in ancestors[:-1] if node.tag == "article"] or [
        node for node in ancestors[:-1] if node in headline_ancestors
    ]
    depths = dict.fromkeys(
        ancestors[: ancestors.index(roots[0]) + 1 if roots else 1], 0
    )
    for element in page.elements:
        if element not in depths and element.parent in depths:
            depths[element] = depths[element.parent] + (element.tag not in FLOW_TAGS)
    return depths


def _core_score_weight(blocks: list[TextBlock], depth: int) -> float:
    """Return the fraction of the core's score that is propagated to a path inside the article."""
    tag = blocks[0].element.tag
    has_siblings = len(blocks) > len({block.element.parent for block in blocks})
    is_prose = tag in FLOW_TAGS and (tag not in HEADINGS | {"p"} or has_siblings)
    if depth == 0:
        return 1.0
    return (
        _INTO_PROSE
        if is_prose or _find_container(blocks[0].element).tag == "section"
        else _INTO_BOX
    ) ** depth


def select_main_blocks(page: Page) -> list[TextBlock]:
    """Return the blocks on paths whose smoothed score is at least ``THRESHOLD`` times the core's score."""
    blocks = _remove_boilerplate(page)
    headline = _find_headline(blocks, page.title)
    distances = (
        _container_distances(page, _find_container(headline.element))
        if headline
        else defaultdict(int)
    )
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if block is not headline:
            blocks_by_path[block.element.path, min(distances[block.element], 2)].append(
                block
            )
    scores = {
        key: _score_tag_path(path_blocks) * _HEADLINE_DISTANCE_DECAY ** key[1]
        for key, path_blocks in blocks_by_path.items()
        if _link_density(path_blocks) <= 0.5
    }
    if not scores:
        return [headline] if headline else []

    best_key = max(scores, key=scores.get)
    core = _find_core_container(blocks_by_path[best_key])
    article_depths = _find_article_elements(page, core, headline)
    # Repeated sections or containers with a class hold parts of the same text; other containers may hold anything.
    is_template = core.tag == "section" or bool(core.attributes.get("class"))

    selected_ids = {id(headline)}
    for key, score in scores.items():
        article_blocks = [
            block for block in blocks_by_path[key] if block.element in article_depths
        ]
        if _find_container(blocks_by_path[key][0].element).path == core.path:
            article_blocks = blocks_by_path[key] if is_template else article_blocks
            core_weight = 1.0
        else:
            core_weight = (
                _core_score_weight(
                    article_blocks, article_depths[article_blocks[0].element]
                )
                if article_blocks
                else 0.0
            )
        if score + core_weight * scores[best_key] >= THRESHOLD * scores[best_key]:
            selected_ids.update(map(id, article_blocks))
    return [block for block in blocks if id(block) in selected_ids]


def get_main_text(html: str) -> str:
    """Return the text of the article's blocks in document order, separated by blank lines."""
    return "\n\n".join(block.text for block in select_main_blocks(parse_page(html)))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column by applying ``get_main_text`` to each full page, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. A null, empty
    or boilerplate-only page yields an empty string. If two paths tie, the earlier one becomes the core.
    Returns one row per input row, including duplicates.
    """

    def extract_batch(html_batch: list[bytes]) -> pa.StructArray:
        texts = pa.array(
            [get_main_text(page.decode(errors="replace")) for page in html_batch],
            pa.string(),
        )
        return pa.StructArray.from_arrays([texts], ["text"])

    return with_struct_fields(
        ensure_parallelism(pages),
        apply_text_udf(extract_batch, "text string", html_col),
    )
