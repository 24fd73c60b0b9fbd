"""Save and load a fitted vocabulary so that term ids stay stable when it is applied to new documents."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    VOCABULARY_SIZE,
    Vocabulary,
    rank_terms,
    compute_term_frequencies,
)
from topicmill.sources.commits import Output


def save_vocabulary(
    documents: DataFrame, output: str, size: int = VOCABULARY_SIZE
) -> None:
    """Rank the documents' ``terms`` by frequency and write the result to the ``vocabulary`` table."""
    target = Output(documents.sparkSession, output)
    with target.commit(full=True) as commit:
        target.write(
            commit, "vocabulary", rank_terms(compute_term_frequencies(documents), size)
        )


def load_vocabulary(spark: SparkSession, output: str) -> Vocabulary:
    """Load the latest committed vocabulary from the output of any job that writes one."""
    source = Output(spark, output)
    if not source.current():
        raise FileNotFoundError(f"no finished vocabulary in {output}")
    return Vocabulary.from_table(source.read_latest("vocabulary", VOCABULARY_SCHEMA))
