"""Data quality checks on a table of whole dump files. Dump conversion jobs are in ``topicmill.plans``."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.dump_checks import audit_files, profile_schema
from topicmill.sources.dumps import parse_records, split_records
from topicmill.sources.storage import repartition_evenly
from topicmill.sources.tables import read_table


def _read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dump records. Always repartition to avoid skew, as one input row may contain most of the records."""
    return repartition_evenly(split_records(read_table(spark, data_dir, "dump_files")))


def dump_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by kind and its duplicate pages, to detect corrupt or overlapping files."""
    file_names = read_table(spark, data_dir, "dump_files").select("file_name")
    return audit_files(file_names, parse_records(_read_dump_records(spark, data_dir)))


def dump_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the elements and attributes in page records for comparison with the declared schema."""
    return profile_schema(_read_dump_records(spark, data_dir))
