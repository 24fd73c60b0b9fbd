"""Convert an export of wikitext files, one per page, to plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit, substring_index

from topicmill.functions.layout import WRAP_COLUMN
from topicmill.operators.documents import convert_pages
from topicmill.sources.commits import Output
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.wikitext_files import WIKITEXT_SUFFIX, read_wikitext_files

OUTPUT_SUFFIX = ".text"


def convert_files(
    files: DataFrame, lexicon: Lexicon, wrap_column: int = WRAP_COLUMN
) -> DataFrame:
    """Convert ``(file_path, wikitext)`` rows to ``(file_path, title, output_path, text)``.

    Files without the wikitext suffix are skipped.
    """
    path_without_suffix = left("file_path", length("file_path") - len(WIKITEXT_SUFFIX))
    pages = files.filter(col("file_path").endswith(WIKITEXT_SUFFIX)).select(
        "file_path",
        substring_index(path_without_suffix, "/", -1).alias("title"),
        concat(path_without_suffix, lit(OUTPUT_SUFFIX)).alias("output_path"),
        col("wikitext").alias("text"),
    )
    return convert_pages(pages, lexicon, wrap_column)


def convert_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    lexicon: Lexicon,
    wrap_column: int = WRAP_COLUMN,
) -> DataFrame:
    """Convert all wikitext files under ``folder``, write them to the ``texts`` table and return it."""
    target = Output(spark, output)
    with target.commit(full=True) as commit:
        target.write(
            commit,
            "texts",
            convert_files(read_wikitext_files(spark, folder), lexicon, wrap_column),
        )
    return read_converted(spark, output)


def read_converted(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``texts`` table written by ``convert_folder``."""
    return Output(spark, output).read(
        "texts", "file_path string, title string, output_path string, text string"
    )
