"""Schemas and readers for a data directory's ``NAME.parquet`` tables, limited to the columns the library uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.sources import storage

SCHEMAS = {
    "dump_files": "file_name string, xml_text string",
    "wikitext_files": "file_path string, wikitext string",
    "page_snapshot": (
        "page_id bigint, ns int, title string, rev_id bigint, edited_at timestamp, revision struct<text: string>"
    ),
    "page_revisions": (
        "rev_id bigint, page_id bigint, ns int, title string, edited_at timestamp, received_at timestamp, "
        "is_deletion boolean, revision struct<text: string>"
    ),
    "articles": "doc_id bigint, title string, text string, subject string, created_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, html string",
    "stop_words": "word string",
    "char_entities": "entity string, glyph string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as stored. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def flatten_revision(pages: DataFrame) -> DataFrame:
    """Replace the ``revision`` struct with a top-level ``text`` column containing its wikitext."""
    return pages.withColumn("text", col("revision.text")).drop("revision")


def read_texts_at(spark: SparkSession, location: str, schema_name: str) -> DataFrame:
    """Read Parquet for text processing, flattening any ``revision`` struct and repartitioning skewed input."""
    df = spark.read.schema(SCHEMAS[schema_name]).parquet(location)
    return storage.repartition_if_skewed(
        flatten_revision(df) if "revision" in df.columns else df
    )


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory using ``read_texts_at``."""
    return read_texts_at(spark, table_path(data_dir, table_name), table_name)


def read_non_null_texts(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Return the rows of ``read_texts`` with non-null text. Empty strings are kept."""
    return read_texts(spark, data_dir, table_name).filter("text IS NOT NULL")
