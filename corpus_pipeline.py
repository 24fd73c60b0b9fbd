"""Corpus preprocessing pipeline: quality filtering, deduplication, pseudonymisation, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, regardless of name. Every stage
handles nulls in any column, texts of any length, duplicate rows and empty tables, as defined by its operator.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from topicmill.llm import packing, pseudonyms, queries, simhash
from topicmill.sources.storage import IterationCheckpoint, repartition_if_skewed
from topicmill.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or empty text."""
    docs = repartition_if_skewed(docs)
    return queries.fit_quality_model(docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(
        repartition_if_skewed(docs), queries.SIMHASH_SETTINGS
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` if present. All rows and nulls are preserved."""
    result_df = pseudonyms.pseudonymise(
        repartition_if_skewed(docs), queries.get_pseudonym_key(spark)
    )
    return (
        result_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights. Upsampled rows keep their ID.

    Documents with no words are dropped. Rows are not sorted in schedule order because packing regroups them.
    """
    return queries.plan_mix(repartition_if_skewed(docs)).whole_documents(
        docs, in_order=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and position in a training sequence."""
    return packing.pack_pieces(
        queries.encode_chunks(repartition_if_skewed(docs)), queries.SEQUENCE_LENGTH
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_pseudonyms", pseudonymise),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    packing.assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
