"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

The blocks of an article tend to share a few root-to-leaf tag paths, and to have more text and more
punctuation than the rest of the page.

1. *Aggregate.* Compute four features per path: non-link text length and punctuation count, in total and per block.
2. *Smooth.* Propagate features between paths that share a container or are adjacent on the page, so that
   headings, lists and quotations inside the article score similarly to its paragraphs.
3. *Fuse.* Combine the four features into one score, their geometric mean.
4. *Threshold.* Keep the blocks whose path scores close enough to the maximum.

Features are weighted by markup: paths inside a `nav` or a `div class="ad"` get zero weight, and paths outside
the page's `article` get a low weight. Extraction is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.llm.html_blocks import (
    ADVERT_WORDS,
    HEADING_TAGS,
    Element,
    Page,
    TextBlock,
    parse_page,
)

THRESHOLD = 0.5

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar social subscribe "
    "toolbar widget".split()
)
# Purely structural tags, whose children are assigned to the enclosing container.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup li ol tbody tfoot thead tr ul".split()
)
# Tags that can wrap a single user comment.
_COMMENT_CONTAINER_TAGS = frozenset({"article", "div", "li"})

_PUNCTUATION_PATTERN = re.compile("[.,;:!?،।、。！，？]")
_MIN_THREAD_COMMENTS = 3
_MAX_BYLINE_CHARS = 60
_OUTSIDE_ARTICLE_WEIGHT = 0.1
_PAGE_LEVEL_SHARE = 0.25
_NEIGHBOUR_SHARE = 0.3


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a `text` column with the article blocks from `html`, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space. A path
    is selected if its score is at least `threshold` times the page's maximum; ties are all selected.

    A page that is null, empty or has no article yields an empty string. Malformed markup is parsed best-effort, and
    there is no limit on page length or depth. Rows are processed independently and only `html` is read, so nulls in
    other columns and duplicate rows have no effect. Empty input returns an empty result.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (html.as_py() or b"").decode(errors="replace")
            for html in html_batch.cast(pa.large_binary())
        )
        return pa.array([main_text(html, threshold) for html in decoded], pa.string())

    return pages.withColumn("text", extract("html"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html.removeprefix("\N{BYTE ORDER MARK}"))
    if not page.blocks:
        return ""
    paths, block_path_ids = _tag_paths(page)
    features, prose_weights = _aggregate_path_features(page, paths, block_path_ids)
    scores = _geometric_mean(_smooth(features, paths, block_path_ids)) * prose_weights
    selected = (scores > 0) & (scores >= threshold * scores.max())
    return "\n\n".join(
        block.text for block, keep in zip(page.blocks, selected[block_path_ids]) if keep
    )


class _TagPath(NamedTuple):
    """A tag path, stored as its last segment and the id of its `parent` path. The page root has id 0."""

    parent: int
    tag: str
    style: str
    in_article: bool
    surrounding: bool


def _tag_paths(page: Page) -> tuple[list[_TagPath], np.ndarray]:
    """Return the page's distinct tag paths, parents first, and the path id of each block."""
    boilerplate = _find_boilerplate_elements(page)
    boilerplate |= _find_comment_thread(page, boilerplate)
    article = _find_article(page, boilerplate)
    paths = [_TagPath(0, "body", "", article is page.elements[0], False)]
    path_ids = {}
    element_path_ids = {page.elements[0]: 0}

    def register_path(path: _TagPath) -> int:
        if path not in path_ids:
            path_ids[path] = len(paths)
            paths.append(path)
        return path_ids[path]

    def get_block_path_id(block: TextBlock) -> int:
        """Return the block's path id. Link-heavy items get an extra `a` segment to separate menus from other lists."""
        path_id = element_path_ids[block.element]
        is_link = 2 * block.n_link_characters > len(
            block.text
        ) and block.element.tag not in ("p", *HEADING_TAGS)
        return (
            register_path(paths[path_id]._replace(parent=path_id, tag="a"))
            if is_link
            else path_id
        )

    for element in page.elements[1:]:
        parent_id = element_path_ids[element.parent]
        in_article = element is article or paths[parent_id].in_article
        element_path_ids[element] = register_path(
            _TagPath(
                parent_id,
                element.tag,
                _normalized_class(element),
                in_article,
                element in boilerplate,
            )
        )
    return paths, np.array([get_block_path_id(block) for block in page.blocks])


def _count_non_link_chars(page: Page, excluded: set[Element]) -> Counter[Element]:
    """Count the non-link characters in each element, including its descendants."""
    lengths: Counter[Element] = Counter()
    for block in page.blocks:
        if block.element not in excluded:
            lengths[block.element] += len(block.text) - block.n_link_characters
    for element in reversed(page.elements[1:]):
        lengths[element.parent] += lengths[element]
    return lengths


def _ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    chain = []
    while element is not None:
        chain.append(element)
        element = element.parent
    return chain


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements whose markup indicates boilerplate, along with their descendants.

    A form or an element with a boilerplate keyword is treated as a layout wrapper if it contains the page's `main`,
    or its title and most of its non-link text. Headings in an article's own header count as article content.
    """
    char_counts = _count_non_link_chars(page, set())
    main, title = (
        next((node for node in page.elements if node.tag == tag), None)
        for tag in ("main", "h1")
    )
    wrappers = {
        *_ancestors(main),
        *(
            node
            for node in _ancestors(title)
            if 2 * char_counts[node] > char_counts[page.elements[0]]
        ),
    }
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements[1:]:
        tag, parent = element.tag, element.parent
        if tag in ("article", "main") or parent in in_article:
            in_article.add(element)
        hints = ({tag} & {"form", "header"}) | (element.words & _BOILERPLATE_WORDS)
        if element in wrappers and tag != "header":
            hints = set()
        if (
            parent in boilerplate
            or hints - {"header"}
            or _is_marked_boilerplate(element)
        ):
            boilerplate.add(element)
        elif hints or parent in in_article_header:
            (in_article_header if element in in_article else boilerplate).add(element)
    return boilerplate | {
        element for element in in_article_header if element.tag not in HEADING_TAGS
    }


def _is_marked_boilerplate(element: Element) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or element.is_hidden
    )


def _find_title(page: Page, boilerplate: set[Element]) -> Element | None:
    return next(
        (
            node
            for node in page.elements
            if node.tag == "h1" and node not in boilerplate
        ),
        None,
    )


def _normalized_class(element: Element) -> str:
    """Return the first CSS class, truncated at its first digit so that numbered variants match."""
    return (
        re.match(r"\s*([^\s0-9]*)", element.attributes["class"])[1]
        if "class" in element.attributes
        else ""
    )


def _find_comment_thread(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Find user comments that have no identifying class or id, along with their thread container.

    Comments are siblings with the same tag and class, each with an author or date byline. They follow the article
    root (the lowest common ancestor of the title and the longest series of paragraphs) and don't share its markup.
    """
    title = _find_title(page, boilerplate)
    paragraph_chars = Counter()
    for block in page.blocks:
        if block.element.parent and block.element not in boilerplate:
            paragraph_chars[block.element.parent] += (
                len(block.text) - block.n_link_characters
            ) * (block.element.tag == "p")
    if (
        title is None
        or len(paragraph_chars) <= _MIN_THREAD_COMMENTS
        or not any(paragraph_chars.values())
    ):
        return set()
    paragraph_ancestors = set(_ancestors(max(paragraph_chars, key=paragraph_chars.get)))
    article, *article_ancestors = (
        node for node in _ancestors(title) if node in paragraph_ancestors
    )
    following = page.elements[page.elements.index(article) + 1 :]
    in_article = _with_descendants({article}, page)
    bylines = [block.element for block in page.blocks if _is_byline(block)]
    byline_containers = {*bylines, *(node.parent for node in bylines)}
    sibling_groups = defaultdict(list)
    for node in following:
        if (
            node in paragraph_chars
            and node.tag in _COMMENT_CONTAINER_TAGS
            and node in byline_containers
            and node not in in_article
        ):
            sibling_groups[node.parent, node.tag, _normalized_class(node)].append(node)
    for node in (article, *article_ancestors):
        sibling_groups.pop((node.parent, node.tag, _normalized_class(node)), None)
    ancestor_set = set(article_ancestors)
    comments = (
        node
        for siblings in sibling_groups.values()
        if len(siblings) >= _MIN_THREAD_COMMENTS
        for node in siblings
    )
    return _with_descendants(
        {node if node.parent in ancestor_set else node.parent for node in comments},
        page,
    )


def _is_byline(block: TextBlock) -> bool:
    is_short = len(block.text) <= _MAX_BYLINE_CHARS
    return (
        is_short
        and block.element.tag not in HEADING_TAGS
        and not block.text.endswith((".", "!", "?"))
    )


def _with_descendants(elements: set[Element], page: Page) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_article(page: Page, boilerplate: set[Element]) -> Element:
    """Return the element marked up as the article, falling back to the page root.

    Prefer the `article` containing the title, then an `article` or `main` with over a third of the non-link text.
    """
    char_counts = _count_non_link_chars(page, boilerplate)
    title = _find_title(page, boilerplate)
    titled_articles = [
        node
        for node in _ancestors(title)
        if node.tag == "article" and char_counts[node] > char_counts[title]
    ]
    candidates = [
        node
        for node in page.elements
        if node.tag in ("article", "main") or node.attributes.get("role") == "main"
    ]
    large_candidates = [
        node
        for node in candidates
        if 3 * char_counts[node] > char_counts[page.elements[0]]
    ]
    return max(
        titled_articles or large_candidates or page.elements[:1],
        key=lambda node: (node.tag == "article", char_counts[node]),
    )


def _aggregate_path_features(
    page: Page, paths: list[_TagPath], block_path_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's four weighted features and a prose weight in [0, 1] that penalizes link text."""

    def sum_by_path(values: list[int]) -> np.ndarray:
        return np.bincount(block_path_ids, values, len(paths))

    n_blocks = np.bincount(block_path_ids, minlength=len(paths))
    char_counts = sum_by_path([len(block.text) for block in page.blocks])
    non_link_ratio = 1 - sum_by_path(
        [block.n_link_characters for block in page.blocks]
    ) / np.maximum(char_counts, 1)
    punctuation_counts = sum_by_path(
        [len(_PUNCTUATION_PATTERN.findall(block.text)) for block in page.blocks]
    )
    weights = np.array(
        [
            0 if path.surrounding else 1 if path.in_article else _OUTSIDE_ARTICLE_WEIGHT
            for path in paths
        ]
    )
    weights = weights * (n_blocks > 0)

    totals = (
        np.column_stack([char_counts, punctuation_counts + 1])
        * (weights * non_link_ratio)[:, None]
    )
    features = np.hstack([totals, totals / np.maximum(n_blocks, 1)[:, None]])
    # Cap the features of paths outside a declared article so they can't outscore it, however short it is.
    in_article = weights == 1
    if in_article.any():
        features[~in_article] = np.minimum(
            features[~in_article],
            _OUTSIDE_ARTICLE_WEIGHT * features[in_article].max(axis=0),
        )
    is_title = np.array([path.tag == "h1" for path in paths])
    return features, weights * np.where(
        is_title, 1, np.minimum(1.5 * non_link_ratio, 1)
    )


def _smooth(
    features: np.ndarray, paths: list[_TagPath], block_path_ids: np.ndarray
) -> np.ndarray:
    """Blend each path's features with its neighbours', using its containers' features as a lower bound.

    A container takes the maximum over its direct children. The page root contains everything, so it propagates
    its features at full weight only to its own paragraphs, headings and lists.
    """
    container_ids = [0] * len(paths)
    for path_id, path in enumerate(paths):
        is_container = path.tag in ("article", "main", "div", "section", "td")
        has_grouping_parent = paths[path.parent].tag in _GROUPING_TAGS
        container_ids[path_id] = (
            path_id
            if is_container
            else container_ids[path.parent] if has_grouping_parent else path.parent
        )
    propagated = np.zeros_like(features)
    np.maximum.at(propagated, container_ids, features)
    in_article = np.array([path.in_article for path in paths])
    if not in_article[0]:
        propagated[in_article] = features[in_article].max(axis=0)
    for path_id, path in enumerate(paths[1:], 1):
        parent_weight = (
            _PAGE_LEVEL_SHARE
            if container_ids[path.parent] == 0 and container_ids[path_id] != 0
            else 1
        )
        propagated[path_id] = np.maximum(
            propagated[path_id], parent_weight * propagated[path.parent]
        )

    prev_ids = block_path_ids[:-1]
    next_ids = block_path_ids[1:]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    np.maximum.at(prev_features, next_ids, features[prev_ids])
    np.maximum.at(next_features, prev_ids, features[next_ids])
    # A title inherits the maximum features of the blocks after it, even if it is in a separate container.
    title_indices = [
        index
        for index, path_id in enumerate(prev_ids.tolist())
        if paths[path_id].tag == "h1"
    ]
    suffix_max = np.maximum.accumulate(features[next_ids][::-1])[::-1]
    np.maximum.at(propagated, prev_ids[title_indices], suffix_max[title_indices])
    return np.maximum(
        propagated,
        (1 - _NEIGHBOUR_SHARE) * features
        + _NEIGHBOUR_SHARE * (prev_features + next_features) / 2,
    )


def _geometric_mean(features: np.ndarray) -> np.ndarray:
    return features.prod(axis=1) ** (1 / features.shape[1])
