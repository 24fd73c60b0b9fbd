"""Derive markup log odds, features and smoothness edges for a page's text blocks from its DOM tree."""

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np

from topicmill.llm.html_blocks import Page, Part

# Log odds that a block is content when it is in boilerplate (e.g. a menu), in the marked content, or outside it.
IN_FURNITURE = -20.0
IN_CONTENT = 7.0
BESIDE_CONTENT = -6.0
# Penalties for giving different labels to adjacent blocks (halved per step between their containers) and siblings.
NEIGHBOUR_TIE, SIBLING_TIE = 2.0, 0.5

# Block features and their prior weights, which training starts from and regularises towards.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_words": 0.3,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_headline": 3.0,
    "in_densest_container": 4.0,
}

# Container scoring: the decay per nesting level, and the multiplier for containing a headline.
_CREDIT_PER_LEVEL, _HEADLINE_CREDIT = 0.6, 8
_MIN_ARTICLE_CHARS = 200


class PageLayout:
    """A page's ``blocks`` and their DOM context. Sizes are character counts excluding link text."""

    def __init__(self, html: bytes):
        page = Page(html.decode(errors="replace"))
        self.blocks = page.blocks
        self._elements = page.elements
        self._n_blocks = self._totals([1] * len(self.blocks))
        is_h1 = [self._elements[block.box].tag == "h1" for block in self.blocks]
        in_article = self._with_descendants(
            [element.part == Part.ARTICLE for element in self._elements]
        )
        for block in compress(self.blocks, is_h1):
            # An article's headline often links to the article itself.
            block.link_share *= not in_article[block.box]

        sizes = [len(block.text) * (1 - block.link_share) for block in self.blocks]
        self._in_furniture = self._furniture(sizes, is_h1)
        sizes = [
            0 if self._in_furniture[block.box] else size
            for block, size in zip(self.blocks, sizes)
        ]
        self._is_headline = [h1 and size > 0 for h1, size in zip(is_h1, sizes)]
        self._in_content, self._in_densest = self._content(sizes), self._densest(sizes)

    def _totals(self, block_values: list[float]) -> list[float]:
        """Sum the block values over each element's subtree."""
        totals = [0.0] * len(self._elements)
        for block, value in zip(self.blocks, block_values):
            totals[block.box] += value
        for i in range(len(totals) - 1, 0, -1):
            totals[self._elements[i].parent] += totals[i]
        return totals

    def _with_descendants(self, mask: list[bool]) -> list[bool]:
        for i, element in enumerate(self._elements):
            mask[i] = mask[i] or mask[element.parent]
        return mask

    def _container(self, box: int) -> int:
        return self._elements[self._elements[box].parent].box

    def _home(self, box: int) -> int:
        """Return a block's container. For text with no enclosing paragraph, this is the block's own box."""
        return box if self._n_blocks[box] > 1 else self._container(box)

    def _furniture(self, sizes: list[float], is_h1: list[bool]) -> list[bool]:
        """Flag elements in boilerplate such as menus, excluding article headers and wrappers of the whole article."""
        in_content = self._with_descendants(
            [element.part > Part.UNKNOWN for element in self._elements]
        )
        in_landmark = self._with_descendants(
            [element.tag in ("article", "main") for element in self._elements]
        )
        subtree_size = self._totals(sizes)
        n_headlines = self._totals(is_h1)
        content_size = self._totals(
            [size * in_content[block.box] for block, size in zip(self.blocks, sizes)]
        )
        n_titles = self._totals(
            [h1 and in_landmark[block.box] for block, h1 in zip(self.blocks, is_h1)]
        )

        def is_content_header(i: int) -> bool:
            container = self._elements[self._container(i)]
            container_is_content = (
                container.part == Part.ARTICLE or container.tag == "main"
            )
            return self._elements[i].part == Part.HEADER and container_is_content

        def wraps_article(i: int) -> bool:
            contains_all_content = (
                not in_content[i] and content_size[i] == content_size[0] > 0
            )
            contains_article = (
                n_headlines[i] > 0 if n_headlines[0] else contains_all_content
            )
            is_most_of_page = subtree_size[i] > max(
                subtree_size[0] / 2, _MIN_ARTICLE_CHARS
            )
            return n_titles[i] == n_titles[0] > 0 or (
                contains_article and is_most_of_page
            )

        boilerplate_hints = [element.part < Part.UNKNOWN for element in self._elements]
        mask = [
            hint and not (is_content_header(i) or wraps_article(i))
            for i, hint in enumerate(boilerplate_hints)
        ]
        return self._with_descendants(mask)

    def _content(self, sizes: list[float]) -> list[bool]:
        """Flag elements in the marked content, skipping teasers: articles with no headline or little text."""
        subtree_size = self._totals(sizes)
        n_headlines = self._totals(self._is_headline)
        for part in (Part.ARTICLE, Part.MAIN):
            candidates = [
                i
                for i, element in enumerate(self._elements)
                if element.part == part and element.tag != "h1"
            ]
            max_size = max((subtree_size[i] for i in candidates), default=0)
            titled = {
                i
                for i in candidates
                if n_headlines[i] and _HEADLINE_CREDIT * subtree_size[i] >= max_size
            }
            if selected := titled or {
                i
                for i in candidates
                if 3 * subtree_size[i] >= max_size > subtree_size[0] / 4
            }:
                return self._with_descendants(
                    [i in selected for i in range(len(subtree_size))]
                )
        return [False] * len(subtree_size)

    def _densest(self, sizes: list[float]) -> list[bool]:
        """Flag elements in the container with the most depth-weighted text, boosting those with their own headline."""
        scores = [0.0] * len(self._elements)
        boosts = [1] * len(self._elements)
        for block, size, is_headline in zip(self.blocks, sizes, self._is_headline):
            if is_headline:
                boosts[self._home(block.box)] = _HEADLINE_CREDIT
            else:
                scores[self._home(block.box)] += size
        for i in range(len(scores) - 1, 0, -1):
            scores[self._container(i)] += _CREDIT_PER_LEVEL * scores[i]
        densest = max(range(len(scores)), key=lambda i: scores[i] * boosts[i])
        return self._with_descendants([i == densest for i in range(len(scores))])

    def markup_log_odds(self) -> np.ndarray:
        """Return each block's log odds of being content based on markup, or 0 if the markup gives no signal.

        A headline may precede its article, so it counts as content when the marked content has none.
        """
        has_content = any(self._in_content)
        lacks_headline = not any(
            self._in_content[block.box]
            for block in compress(self.blocks, self._is_headline)
        )

        def get_log_odds(box: int, is_headline: bool) -> float:
            if self._in_furniture[box]:
                return IN_FURNITURE
            if not has_content:
                return 0.0
            return (
                IN_CONTENT
                if self._in_content[box] or (is_headline and lacks_headline)
                else BESIDE_CONTENT
            )

        return np.array(
            [
                get_log_odds(block.box, flag)
                for block, flag in zip(self.blocks, self._is_headline)
            ]
        )

    def looks(self) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
        rows = [
            (
                1,
                math.log1p(block.text.count(" ")),
                block.link_share,
                block.text[-1] in '.!?"”。',
                self._elements[block.box].tag in ("p", "pre", "blockquote"),
                is_headline,
                self._in_densest[block.box],
            )
            for block, is_headline in zip(self.blocks, self._is_headline)
        ]
        return np.array(rows, np.float64).reshape(-1, len(PRIOR_WEIGHTS))

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield smoothness edges linking each block to the previous block and the last sibling with the same tag."""
        last_sibling, previous_ancestors = {}, []
        for i, block in enumerate(self.blocks):
            ancestors = [self._home(block.box)]
            while len(ancestors) < 4:
                ancestors.append(self._container(ancestors[-1]))
            if (
                common_ancestor := next(
                    (box for box in ancestors if box in previous_ancestors), None
                )
            ) is not None:
                distance = ancestors.index(common_ancestor) + previous_ancestors.index(
                    common_ancestor
                )
                yield i - 1, i, NEIGHBOUR_TIE / 2**distance
            sibling_key = ancestors[0], self._elements[block.box].tag
            if sibling_key in last_sibling:
                yield last_sibling[sibling_key], i, SIBLING_TIE
            last_sibling[sibling_key], previous_ancestors = i, ancestors
