"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

Article blocks share a few root-to-leaf tag paths and contain long, punctuated text. Each path is
therefore scored on text length and punctuation count, both as totals and as per-block means. These
four features are smoothed over neighbouring paths, so an article's headings, lists and tables are
retained with its prose. Their geometric mean is then compared to a fraction of the page's maximum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewalk.llm.html_blocks import HEADINGS, Page, Path
from edgewalk.llm.rows import add_columns

# Tag names, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply search "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# A name with one of these words describes a layout or a topic, like "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_NAMES = frozenset("article article-body entry-content post-content".split())
_PAGE_TAGS = frozenset(["", "html", "body", "main"])
_CONTAINER_TAGS = _PAGE_TAGS | {"article", "center", "div", "section", "td"}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。，；：！？"
# Decay factor for features that propagate across a container boundary outside any article.
_BOUNDARY_DECAY = 0.3
# Weights for text marked up as an article and for text in the title's subtree.
_ARTICLE_WEIGHT, _TITLE_WEIGHT = 4, 2
DEFAULT_THRESHOLD = 0.6


class _Role(NamedTuple):
    furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    in_main: bool = False
    in_titled_article: bool = False


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or replace ``text`` with the article extracted from ``html``, one line per block.

    Paths that score below ``threshold`` times the page's maximum are dropped, as are paths that
    consist mostly of links or are marked up as menus, headers, footers, sidebars, notices, ads,
    forms or comments. Character references are decoded, and whitespace within a block is collapsed
    to a single space.

    Pages of any size or depth are parsed in full, in linear time. Each row is processed
    independently. Null pages, empty pages and pages with no article yield an empty string.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html or "", threshold) for html in batch.to_pylist()]]

    return add_columns(pages, "html", extract_batch, "text STRING")


def main_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    totals = np.zeros((len(page.paths), 4))
    for path_id, text, link_chars in page.blocks:
        totals[path_id] += (
            1,
            len(text) - link_chars,
            sum(map(text.count, _PUNCTUATION)),
            link_chars,
        )
    block_counts, lengths, punctuation_counts, link_chars = totals.T

    h1_counts = _subtree_sums(page.paths, [path.tag == "h1" for path in page.paths])
    roles = _infer_roles(page.paths, h1_counts, lengths)
    eligible = (block_counts > 0) & list(
        map(_may_be_content, page.paths, roles, link_chars > lengths)
    )
    eligible = _narrow_to_preferred(
        eligible, [role.in_main or role.in_titled_article for role in roles]
    )
    eligible = _narrow_to_preferred(
        eligible, [role.in_titled_article for role in roles]
    )
    weights = eligible * [_ARTICLE_WEIGHT if role.in_article else 1 for role in roles]
    weights[
        _mark_titled_subtree(page.paths, h1_counts, lengths * eligible)
    ] *= _TITLE_WEIGHT

    sums = np.column_stack([lengths, punctuation_counts]) + 1
    features = (
        np.hstack([sums, sums / np.maximum(block_counts, 1)[:, None]])
        * weights[:, None]
    )
    scores = (
        _smooth_features(features, page.paths, roles).prod(axis=1)
        ** (1 / features.shape[1])
        * eligible
    )
    # Lower the threshold for titles, which are often one or two containers away from the body text.
    threshold_scale = np.array(
        [_BOUNDARY_DECAY**2 if path.tag == "h1" else 1 for path in page.paths]
    )
    selected = eligible & (scores >= threshold * threshold_scale * scores.max())
    return "\n".join(block.text for block in page.blocks if selected[block.path])


def _subtree_sums(paths: list[Path], values: Sequence[float]) -> list[float]:
    sums = list(values)
    for path_id in range(len(paths) - 1, 0, -1):
        sums[paths[path_id].parent] += sums[path_id]
    return sums


def _infer_roles(
    paths: list[Path], h1_counts: list[float], lengths: np.ndarray
) -> list[_Role]:
    """Infer each path's role from its markup and its subtree's ``h1`` count and text length."""
    subtree_lengths = _subtree_sums(paths, lengths.tolist())
    roles = [_Role()]
    for path_id, (parent, tag, names, _serial) in enumerate(paths[1:], 1):
        identifiers = [tag, *names.split()]
        is_article = not _ARTICLE_NAMES.isdisjoint(identifiers)
        # An element containing the title and most of the text is a page wrapper regardless of name.
        is_wrapper = tag in _PAGE_TAGS or (
            h1_counts[path_id] and 2 * subtree_lengths[path_id] > subtree_lengths[0]
        )
        parent_role = _Role() if tag == "main" else roles[parent]
        words = set() if is_wrapper else set(_name_words(identifiers))
        role = _Role(
            parent_role.furniture or bool(words & _BOILERPLATE_WORDS),
            parent_role.in_header or "header" in (tag, *words),
            parent_role.in_article or is_article,
            parent_role.in_main or "main" in identifiers,
            parent_role.in_titled_article or (is_article and h1_counts[path_id] > 0),
        )
        roles.append(role)
    return roles


def _narrow_to_preferred(eligible: np.ndarray, preferred: list[bool]) -> np.ndarray:
    intersection = eligible & preferred
    return intersection if intersection.any() else eligible


def _mark_titled_subtree(
    paths: list[Path], h1_counts: list[float], lengths: np.ndarray
) -> list[bool]:
    """Return a mask for the innermost subtree containing a title and over a third of the text."""
    subtree_lengths = _subtree_sums(paths, lengths.tolist())
    candidates = np.flatnonzero(
        np.logical_and(h1_counts, 3 * np.array(subtree_lengths) > subtree_lengths[0])
    )
    subtree_root = candidates.max(initial=0)
    in_subtree = [False]
    for path_id, path in enumerate(paths[1:], 1):
        in_subtree.append(path_id == subtree_root or in_subtree[path.parent])
    return in_subtree


def _name_words(names: list[str]) -> Iterator[str]:
    for name in names:
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if _QUALIFIERS.isdisjoint(words):
            yield from words


def _may_be_content(path: Path, role: _Role, mostly_links: bool) -> bool:
    if role.furniture:
        return False
    if role.in_article and (
        path.tag in HEADINGS or (path.tag == "p" and not role.in_header)
    ):
        return True
    return not (role.in_header or mostly_links)


def _is_container_boundary(path: Path, parent_role: _Role) -> bool:
    in_content = parent_role.in_article or (
        parent_role.in_main and path.tag == "section"
    )
    return (path.tag in _CONTAINER_TAGS or "-" in path.tag) and not in_content


def _smooth_features(
    features: np.ndarray, paths: list[Path], roles: list[_Role]
) -> np.ndarray:
    """Propagate feature maxima through the path tree, decaying them at each container boundary."""
    decays = [
        _BOUNDARY_DECAY if _is_container_boundary(path, roles[path.parent]) else 1.0
        for path in paths
    ]
    smoothed = features.copy()
    for path_id in range(len(paths) - 1, 0, -1):
        parent_features = smoothed[paths[path_id].parent]
        np.maximum(
            parent_features, decays[path_id] * smoothed[path_id], out=parent_features
        )
    for path_id, path in enumerate(paths):
        # Features decay leaving a cell but not entering it. This isolates layout table cells while
        # letting a table within the body text inherit that text's features.
        decay = 1.0 if path.tag == "td" else decays[path_id]
        np.maximum(
            smoothed[path_id], decay * smoothed[path.parent], out=smoothed[path_id]
        )
    return smoothed
