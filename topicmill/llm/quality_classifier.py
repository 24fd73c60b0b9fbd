"""A quality classifier that labels each line as good or bad using a conditional random field (CRF).

Short lines are hard to classify without the context of neighbouring lines. A document's score is the expected
fraction of its text in good lines: the length-weighted mean of the forward-backward marginals. The score depends
only on the text, and the features are structural rather than lexical, so one model works across many languages.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from topicmill.llm.batches import (
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from topicmill.llm.chain_crf import ChainCrf
from topicmill.sources.storage import store_table

# Each class's fraction of a line's bytes is a feature. Other bytes, such as lowercase and non-ASCII, have no class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#*$%&@^~=+_\\",
    "|<>[]{}/",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
_N_LINE_FEATURES = len(_BYTE_CLASSES) + 8
_DOCUMENTS_PER_CHAIN = 3


def _extract_line_features(line: bytes, is_repeated: bool) -> tuple[float, ...]:
    """Return the line's length in bytes, followed by structural features ranging from 0 to about 1."""
    words = line.split()
    byte_classes = line.translate(_BYTE_CLASS_LOOKUP)
    n_words, next_words = len(words), words[1:]
    return (
        len(line),
        *(
            byte_classes.count(class_id) / len(line)
            for class_id in range(len(_BYTE_CLASSES))
        ),
        math.tanh(math.log(n_words) / 5),
        math.tanh(len(line) / n_words / 20),
        1 - len(set(words)) / n_words,
        (len(next_words) - len(set(zip(words, next_words)))) / n_words,
        sum(map(operator.eq, words, next_words)) / n_words,
        line.endswith((b".", b"?", b'"')),
        is_repeated,
    )


@dataclass(frozen=True)
class Lines:
    """Raw features of the non-blank lines in a batch of texts, and the line count of each text."""

    measures: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Lines":
        text_lines = [
            [line for line in map(bytes.strip, text.split(b"\n")) if line]
            for text in texts
        ]

        def iter_rows() -> Iterator[tuple[float, ...]]:
            for lines in text_lines:
                occurrences = Counter(lines)
                yield from (
                    _extract_line_features(line, occurrences[line] > 1)
                    for line in lines
                )

        return cls(
            np.fromiter(iter_rows(), (np.float32, _N_LINE_FEATURES)),
            np.array(list(map(len, text_lines)), np.int64),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.measures[:, 0].astype(np.float64)

    @property
    def features(self) -> np.ndarray:
        """The structural features and their square roots, which help a linear model separate small values from zero."""
        raw_features = self.measures[:, 1:].astype(np.float64)
        return np.hstack([raw_features, np.sqrt(raw_features)])


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample whole labelled documents in hash order and return their ``label``, ``n_lines`` and ``measures``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            lines = Lines.of(as_bytes(batch["text"]))
            features = to_binary_array(
                lines.measures.ravel(),
                lengths_to_offsets(lines.counts * _N_LINE_FEATURES),
            )
            yield pa.record_batch(
                [batch["lot"], batch["label"], lines.counts, features], columns
            )

    columns = ["lot", "label", "n_lines", "measures"]
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.select(xxhash64("doc_id", "text").alias("lot"), "label", "text")
    line_features = texts.mapInArrow(
        extract_features, "lot long, label int, n_lines long, measures binary"
    )
    line_features = store_table(
        line_features.filter(col("n_lines").between(1, max_lines)), "labelled-lines"
    )

    line_counts = (
        line_features.select("lot", "n_lines")
        .distinct()
        .orderBy("lot")
        .limit(max_documents)
        .toArrow()
    )
    sampled_hashes = line_counts["lot"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) <= max_lines
    ]
    is_sampled = (
        col("lot") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    return (
        line_features.filter(is_sampled)
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    Null, empty and blank texts have no good lines and score 0. Texts are never truncated. Rows are scored
    independently, so duplicate rows and null ids do not affect scores. Empty input produces empty output.
    """

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 200_000,
    ) -> "QualityModel":
        """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

        The sample is capped at ``max_documents`` whole documents and ``max_lines`` total lines. Lines inherit their
        document's label, and each chain concatenates three documents so that the model also sees label transitions.
        Null and invalid labels are ignored, conflicting labels resolve to 0, and rows are deduplicated. If there
        are no labels, every non-blank text is classified as good.
        """
        sample = _sample_labelled_documents(
            documents, labels.select("doc_id", "label"), max_documents, max_lines
        )
        features = np.frombuffer(
            b"".join(sample["measures"].to_pylist()), np.float32
        ).reshape(-1, _N_LINE_FEATURES)
        lines = Lines(features, sample["n_lines"].to_numpy())
        chain_offsets = np.union1d(
            lengths_to_offsets(lines.counts)[::_DOCUMENTS_PER_CHAIN], [len(features)]
        )
        return cls(
            ChainCrf.fit(
                lines.features,
                np.repeat(sample["label"].to_numpy(), lines.counts),
                chain_offsets,
            )
        )

    def line_scores(self, lines: Lines) -> np.ndarray:
        """Return the probability that each line is good."""
        return self.crf.marginals(
            lines.features, lengths_to_offsets(lines.counts[lines.counts > 0])
        )

    def text_scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's expected fraction of bytes in good lines."""
        lines = Lines.of(texts)
        text_indices = np.repeat(np.arange(len(texts)), lines.counts)
        good_bytes = np.bincount(
            text_indices, lines.lengths * self.line_scores(lines), len(texts)
        )
        return good_bytes / np.maximum(
            np.bincount(text_indices, lines.lengths, len(texts)), 1
        )

    def score(self, text: Column) -> Column:
        """Return a quality score between 0 and 1 for a text column."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self.text_scores(as_bytes(batch["text"]))
                            for batch in batches
                        ),
                    ]
                )
            )

        return score_texts(text)

    def classify(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scored = documents.select("doc_id", self.score(col("text")).alias("score"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents scoring at least ``threshold``, preserving all columns regardless of name."""
        return documents.filter(self.score(col("text")) >= threshold)
