"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A classifier assigns each block the log odds of being content, which set its source or sink capacity.
Edges connect consecutive blocks and DOM siblings. The minimum cut then gives the most likely labelling
of the whole page: a short line inside an article is kept, while a sentence inside a menu is dropped.

The log odds combine explicit markup signals, which have fixed weights, with appearance features. Appearance weights
are learned from the crawl, using well-marked pages as weak labels, and decide pages with uninformative markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from topicmill.llm.batches import as_bytes, split_batches_by_bytes
from topicmill.llm.min_cut import find_source_side
from topicmill.llm.optimise import minimise, sigmoid
from topicmill.llm.page_layout import PRIOR_WEIGHTS, PageLayout

# Content log odds for a block consisting entirely of link text.
LINK_ONLY_LOG_ODDS = -9.0
# Cap the appearance score's magnitude so that it never overrides the markup.
MAX_APPEARANCE_SCORE = 4.0

_CAPACITY_UNIT = 100
_BLOCKS_PER_LABEL = 8
# Pseudo-count added to the sample size, so that regularisation dominates when there are only a few pages.
_PRIOR_BLOCKS = 2000


def _sample_labelled_blocks(pages: DataFrame, max_pages: int) -> np.ndarray:
    """Return training rows (markup-derived label, appearance features) for a few blocks per label and sampled page."""

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            rows = [
                sample_page_blocks(PageLayout(html)).tobytes()
                for html in as_bytes(batch["html"])
            ]
            yield pa.record_batch(
                {"lot": batch["lot"], "examples": pa.array(rows, pa.binary())}
            )

    def sample_page_blocks(layout: PageLayout) -> np.ndarray:
        markup_scores = layout.markup_log_odds()
        label_groups = np.flatnonzero(markup_scores > 0), np.flatnonzero(
            markup_scores < 0
        )
        selected = np.concatenate(
            [
                indices[:: 1 + len(indices) // _BLOCKS_PER_LABEL]
                for indices in label_groups
            ]
        )
        return np.column_stack([markup_scores > 0, layout.looks()])[selected]

    stride = 1 + pages.count() // max_pages
    sampled_pages = pages.filter(xxhash64("page_id") % stride == 0).select(
        xxhash64("html").alias("lot"), "html"
    )
    examples = sampled_pages.mapInArrow(extract_examples, "lot long, examples binary")
    sample = examples.distinct().orderBy("lot").limit(max_pages).toArrow()
    return np.frombuffer(b"".join(sample["examples"].to_pylist())).reshape(
        -1, 1 + len(PRIOR_WEIGHTS)
    )


@dataclass(frozen=True)
class Extractor:
    """A main-text extractor. Appearance feature weights default to the priors; use ``fit`` to learn them."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 2000, penalty: float = 0.01
    ) -> "Extractor":
        """Fit a logistic regression on a hash sample of at most ``max_pages`` distinct pages (``page_id``, ``html``).

        The per-block L2 ``penalty`` keeps the weights near the priors, since a crawl may contain very few templates.
        """
        examples = _sample_labelled_blocks(pages, max_pages)
        prior = np.array(cls().weights)
        labels = examples[:, 0]
        features = examples[:, 1:]
        n_blocks = len(examples) + _PRIOR_BLOCKS

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ weights
            delta = weights - prior
            value = (
                np.logaddexp(0, log_odds).sum() - labels @ log_odds
            ) / n_blocks + penalty / 2 * (delta @ delta)
            return (
                value,
                features.T @ (sigmoid(log_odds) - labels) / n_blocks + penalty * delta,
            )

        return cls(tuple(minimise(loss, prior).tolist()))

    def main_text(self, html: bytes) -> str:
        """Return the text of the blocks that the minimum cut labels as content, joined by spaces."""
        layout = PageLayout(html)
        link_scores = LINK_ONLY_LOG_ODDS * np.array(
            [block.link_share for block in layout.blocks]
        )
        log_odds = (
            layout.markup_log_odds()
            + link_scores
            + np.clip(
                layout.looks() @ self.weights,
                -MAX_APPEARANCE_SCORE,
                MAX_APPEARANCE_SCORE,
            )
        )
        capacities = np.rint(_CAPACITY_UNIT * log_odds).astype(int).tolist()
        labels = find_source_side(
            capacities,
            ((u, v, round(_CAPACITY_UNIT * cost)) for u, v, cost in layout.ties()),
        )
        return " ".join(
            block.text for block, is_content in zip(layout.blocks, labels) if is_content
        )

    def text(self, html: Column) -> Column:
        """Extract the main text from an HTML column."""

        @arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes([pa.record_batch({"html": pages})], "html")
            texts = [
                pa.array(
                    list(map(self.main_text, as_bytes(batch["html"]))), pa.string()
                )
                for batch in batches
            ]
            return pa.chunked_array(texts, pa.string()).combine_chunks()

        return extract(html)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each page (``page_id``, ``url``, ``html``).

        Character references are decoded and whitespace is collapsed. Null, empty or content-free pages produce an
        empty string. There is no limit on page length or nesting depth. Blocks whose labels are equally likely are
        dropped. Rows are processed independently without a shuffle, so duplicate rows and null ids or URLs are
        passed through. Empty input returns no rows. Other columns are ignored.
        """
        texts = pages.select("page_id", "url", self.text(col("html")).alias("text"))
        return texts.withColumn("n_chars", length("text").cast("long"))
