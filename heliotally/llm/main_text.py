"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu 2013).

Content is concentrated in a few tag paths with long, well-punctuated text. Boilerplate such as
navigation and notices is spread over other paths in short fragments.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliotally.llm.frames import utf8_bytes, with_computed_columns
from heliotally.llm.html_blocks import Page, parse_page

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？।،؟]")
# Fraction of a score propagated to a child element and to the parent element, respectively.
_INWARD, _OUTWARD = 0.9, 0.15
# Down-weight form text so any article outranks it, unless the form wraps the whole page.
_FORM_WEIGHT = 0.1
# Elements that may enclose a whole article. Lists, tables and the like are only parts of one.
_CONTAINER_TAGS = frozenset(
    {"article", "main", "section", "div", "td", "form", "center"}
)
# Minimum article length, set above the amount of text under a masthead or notice title.
_ARTICLE_CHARS = 400


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add ``text``: the ``html`` blocks on paths scoring at least ``threshold`` times the maximum.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines in document order; ``<br>`` ends a block. Null, empty and boilerplate-only pages
    produce an empty string. Each row is processed independently and without truncation, and paths
    with equal scores are kept or dropped together.
    """

    def extract_batch(markups: pa.Array) -> pa.StructArray:
        decoded = (markup.decode(errors="replace") for markup in markups.to_pylist())
        texts = [extract_page_text(markup, threshold) for markup in decoded]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return with_computed_columns(
        pages, extract_batch, "text string", utf8_bytes("html")
    )


def extract_page_text(markup: str, threshold: float) -> str:
    """Extract the main text of a single page."""
    page = parse_page(markup)
    if not page.blocks:
        return ""
    scores = score_paths(page)
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    return "\n".join(block.text for block in page.blocks if is_content[block.path])


def score_paths(page: Page) -> np.ndarray:
    """Score each path by text length, punctuation and their per-block ratios, then smooth."""
    path_ids = [block.path for block in page.blocks]

    def sum_by_path(values: list[int] | None) -> np.ndarray:
        return np.bincount(path_ids, values, len(page.paths))

    block_counts = np.maximum(sum_by_path(None), 1)
    total_chars = sum_by_path([len(block.text) for block in page.blocks])
    non_link_chars = total_chars - sum_by_path(
        [block.link_chars for block in page.blocks]
    )
    punct_counts = 1 + sum_by_path(
        [len(_PUNCTUATION.findall(block.text)) for block in page.blocks]
    )
    weight = (
        non_link_chars
        / np.maximum(total_chars, 1)
        * np.where(_within_tag_mask(page, "form"), _FORM_WEIGHT, 1)
    )
    weight[_boilerplate_mask(page, non_link_chars.tolist())] = 0
    weight[
        _outside_article_mask(page, np.where(weight > 0, non_link_chars, 0).tolist())
    ] = 0
    raw_scores = (
        non_link_chars
        * (non_link_chars / block_counts)
        * punct_counts
        * (punct_counts / block_counts)
    ) ** 0.25
    return _smooth_scores(page, (raw_scores * weight).tolist()) * weight


def _within_tag_mask(page: Page, tag: str) -> list[bool]:
    """Flag the paths that contain a ``tag`` element."""
    mask = [False]
    for path in page.paths[1:]:
        mask.append(mask[path.parent] or path.tag == tag)
    return mask


def _boilerplate_mask(page: Page, lengths: list[float]) -> list[bool]:
    """Flag boilerplate paths. ``main`` and an article's own title never inherit the flag."""
    in_article = _within_tag_mask(page, "article")
    wrappers = _find_article_wrappers(page, lengths)
    mask = [False]
    for path_id, path in enumerate(page.paths[1:], start=1):
        parent, inherited = page.paths[path.parent], mask[path.parent]
        if path.tag == "h1" and in_article[path_id]:
            if any(name.endswith("header") for name in (parent.tag, *parent.labels)):
                inherited = mask[parent.parent]
        is_boilerplate = path.is_furniture or (
            path.is_labelled and path_id not in wrappers
        )
        mask.append(is_boilerplate or (inherited and path.tag != "main"))
    return mask


def _find_article_wrappers(page: Page, lengths: list[float]) -> set[int]:
    """Return the paths that enclose the article, regardless of labels such as "content-sidebar".

    Excluding other boilerplate, they contain every title and the page's only article-length text.
    """
    chars = list(lengths)
    title_counts = [int(path.tag == "h1") for path in page.paths]
    candidates = set()
    for path_id, path in reversed(list(enumerate(page.paths))[1:]):
        if title_counts[path_id] and chars[path_id] >= _ARTICLE_CHARS:
            candidates.add(path_id)
        if not path.is_furniture and (path_id in candidates or not path.is_labelled):
            chars[path.parent] += chars[path_id]
            title_counts[path.parent] += title_counts[path_id]
        elif page.paths[path.parent].tag == "article":
            title_counts[path.parent] += title_counts[path_id]
    return {
        i
        for i in candidates
        if title_counts[i] == title_counts[0] and chars[0] - chars[i] < _ARTICLE_CHARS
    }


def _outside_article_mask(page: Page, lengths: list[float]) -> list[bool]:
    """Flag the paths outside the page's article element.

    This is the innermost ``article`` or ``main`` that contains every title and at least
    ``_ARTICLE_CHARS`` characters, which rules out teasers. If there is none, no path is flagged.
    """
    chars = list(lengths)
    title_counts = [
        int(path.tag == "h1" and length > 0)
        for path, length in zip(page.paths, lengths)
    ]
    total_titles, article_id = sum(title_counts), 0
    for path_id, path in reversed(list(enumerate(page.paths))[1:]):
        is_full_article = (
            0 < title_counts[path_id] == total_titles
            and chars[path_id] >= _ARTICLE_CHARS
        )
        if is_full_article and path.tag in ("article", "main"):
            article_id = path_id
            break
        chars[path.parent] += chars[path_id]
        title_counts[path.parent] += title_counts[path_id]
    mask = [article_id != 0]
    for path_id, path in enumerate(page.paths[1:], start=1):
        mask.append(mask[path.parent] and path_id != article_id)
    return mask


def _smooth_scores(page: Page, scores: list[float]) -> np.ndarray:
    """Propagate scores to nearby paths, decaying with distance in the path tree.

    This boosts the headings, lists and captions among an article's paragraphs. Scores decay sharply
    when leaving a container, unless it is nested in an ``article``; only a sibling title receives
    the score without that penalty.
    """
    in_article = _within_tag_mask(page, "article")
    max_score = max(scores)
    non_root_paths = list(enumerate(page.paths))[1:]
    for path_id, path in reversed(non_root_paths):
        factor = (
            _OUTWARD
            if path.tag in _CONTAINER_TAGS and not in_article[path.parent]
            else 1
        )
        scores[path.parent] = max(scores[path.parent], factor * scores[path_id])
    for path_id, path in non_root_paths:
        factor = _INWARD / _OUTWARD if path.tag == "h1" else _INWARD
        scores[path_id] = max(
            scores[path_id], min(factor * scores[path.parent], max_score)
        )
    return np.array(scores)
