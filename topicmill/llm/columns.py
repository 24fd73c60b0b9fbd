"""Column expressions and joins shared by several operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from topicmill.functions.expressions import extract_matches

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit("")).alias(column_name)


def words(text: Column) -> Column:
    """Tokenise the text on ASCII whitespace."""
    return extract_matches(text, WORD)


def document_key(*content_columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash to distinguish documents with null or duplicate IDs."""
    return struct("doc_id", xxhash64(*content_columns).alias("content")).alias("key")


def select_documents_by_key(
    documents_df: DataFrame, key: Column, selection_df: DataFrame
) -> DataFrame:
    """Join each row of ``selection_df`` to one document with the same ``key``, returned in a ``document`` struct.

    The struct prevents column name collisions. Document text is shuffled only once, and each task
    deduplicates its rows by key before the shuffle.
    """
    # Struct join keys would differ in nullability, and the cast between them would trigger a second shuffle.
    keyed_df = documents_df.select(
        to_json(key).alias("key"), struct("*").alias("document")
    )
    selection_df = selection_df.withColumn("key", to_json("key"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed_df.withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
        .join(selection_df, "key")
    )
