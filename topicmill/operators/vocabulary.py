"""Term frequencies, the ranked vocabulary and count vectors. Documents have an array column ``terms``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    asc,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    posexplode_outer,
    row_number,
    unwrap_udt,
)

from topicmill.functions.expressions import with_pushdown_barrier

VOCABULARY_SIZE = 20_000
# Capped because the vocabulary is collected to the driver and broadcast.
MAX_VOCABULARY_SIZE = 1_000_000

FREQUENCY_SCHEMA = "term string, corpus_freq bigint, doc_freq bigint"
VOCABULARY_SCHEMA = f"term_id int, {FREQUENCY_SCHEMA}"


def frequency_sort_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, then term so that ids are reproducible."""
    return [desc("corpus_freq"), asc("term")]


def compute_term_frequencies(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each term's occurrences (``corpus_freq``) and documents (``doc_freq``) per group of ``by``.

    Each document emits its distinct terms followed by all its terms. Both counts are then plain sums that
    can be aggregated map-side, and no document id is shuffled.
    """
    arrays = documents.select(
        *by, "terms", with_pushdown_barrier(array_distinct("terms")).alias("distinct")
    )
    combined = arrays.select(
        *by,
        F.size("distinct").alias("n_distinct"),
        concat("distinct", "terms").alias("terms"),
    )
    exploded = combined.select(
        *by, "n_distinct", posexplode_outer("terms").alias("place", "term")
    )
    grouped = exploded.filter("place IS NOT NULL").groupBy(*by, "term")
    return grouped.agg(
        count_if(col("place") >= col("n_distinct")).alias("corpus_freq"),
        count_if(col("place") < col("n_distinct")).alias("doc_freq"),
    )


def merge_frequencies(frequencies: DataFrame) -> DataFrame:
    """Sum term frequencies computed over disjoint sets of documents."""
    return frequencies.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("corpus_freq", "doc_freq"))
    )


def rank_terms(frequencies: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``size`` most frequent terms with their 0-based rank as ``term_id``.

    Each task keeps only its top ``size`` terms, and the unpartitioned window sees at most ``size`` rows.
    """
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"the vocabulary size must be between 1 and {MAX_VOCABULARY_SIZE}, not {size}"
        )
    term_id = row_number().over(Window.orderBy(*frequency_sort_order())) - 1
    top_terms = frequencies.orderBy(*frequency_sort_order()).limit(size)
    return top_terms.select(term_id.alias("term_id"), "term", "corpus_freq", "doc_freq")


def vector_entries() -> tuple[Column, Column]:
    """Unpack the sparse vector ``features`` into the array columns ``term_ids`` and ``term_counts``."""
    vector = unwrap_udt("features")
    return vector["indices"].alias("term_ids"), vector["values"].cast(
        "array<bigint>"
    ).alias("term_counts")


def explode_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Return one ``(key, term_id, tf)`` row per non-zero entry of the count vectors."""
    return vectors.select(
        key, inline(arrays_zip("term_ids", "term_counts")).alias("term_id", "tf")
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """An in-memory ranked vocabulary that converts terms to count vectors without a shuffle."""

    spark: SparkSession
    rows: pa.Table

    @classmethod
    def from_table(
        cls, table: DataFrame, max_size: int = MAX_VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Load the output of ``rank_terms``; raise ``ValueError`` if it has more than ``max_size`` terms."""
        rows = table.limit(max_size + 1).toArrow().sort_by("term_id")
        if rows.num_rows > max_size:
            raise ValueError(f"the vocabulary has more than {max_size} terms")
        return cls(table.sparkSession, rows)

    @classmethod
    def fit(cls, documents: DataFrame, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Build a vocabulary from the ``size`` most frequent terms in the documents."""
        return cls.from_table(rank_terms(compute_term_frequencies(documents), size))

    def __len__(self) -> int:
        return self.rows.num_rows

    @cached_property
    def terms(self) -> list[str]:
        """The terms, ordered by ``term_id``."""
        return self.rows["term"].to_pylist()

    @property
    def total_tokens(self) -> int:
        """The number of non-zero entries in the count vectors of the training documents."""
        return pc.sum(self.rows["doc_freq"], min_count=0).as_py()

    def table(self) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``(term_id, term, corpus_freq, doc_freq)``."""
        return self.spark.createDataFrame(self.rows, VOCABULARY_SCHEMA)

    @cached_property
    def _vectoriser(self) -> CountVectorizerModel:
        # CountVectorizerModel.from_vocabulary makes one JVM call per term; this passes all terms in one call.
        jvm = self.spark._jvm
        terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(self.terms))
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return model.setInputCol("terms").setOutputCol("features")

    def vectorise(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with a count vector over the vocabulary.

        ``features`` is the sparse vector for Spark ML; ``term_ids`` (ascending) and ``term_counts`` hold the
        same data as arrays. ``n_known`` and ``n_unknown`` count in-vocabulary and out-of-vocabulary tokens.
        """
        encoded = self._vectoriser.transform(documents).withColumn(
            "features", with_pushdown_barrier(col("features"))
        )
        term_ids, term_counts = vector_entries()
        n_known = aggregate(
            term_counts, lit(0).cast("bigint"), lambda total, count: total + count
        )
        n_unknown = F.size("terms") - n_known
        vectors = encoded.select(
            "*",
            term_ids,
            term_counts,
            n_known.alias("n_known"),
            n_unknown.alias("n_unknown"),
        )
        return vectors.drop("terms")

    def entries(self, vectors: DataFrame, key: str) -> DataFrame:
        """Join the output of ``explode_vectors`` to the vocabulary on ``term_id``."""
        return explode_vectors(vectors, key).join(broadcast(self.table()), "term_id")
