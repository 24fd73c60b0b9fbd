import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples
from topicmill.llm.packing import assemble_sequences

# Synthetic test address.
EMAIL_ADDRESS = "ann.lee@example.com"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus: clean docs 0-59, low-quality docs 60-89, duplicates of doc 5, and two sharing an email."""
    texts = [
        *map(prose, range(60)),
        *map(junk, range(60, 90)),
        prose(5),
        prose(5).replace("\n", " \n"),
    ]
    texts += [f"{prose(seed)} Write to {EMAIL_ADDRESS} today." for seed in (92, 93)]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in enumerate(texts)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n < 60)) for n in range(20, 80)]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        stage_outputs.append(
            collect_dicts(docs := spark.read.parquet(str(tmp_path / name)))
        )
    filtered, deduped, pseudonymised, mixed, _ = stage_outputs

    assert sorted(row["doc_id"] for row in filtered) == [*range(60), 90, 91, 92, 93]
    assert (
        sorted(row["doc_id"] for row in deduped)
        == sorted(row["doc_id"] for row in pseudonymised)
        == [*range(60), 92, 93]
    )
    email_counts = Counter(
        email for row in pseudonymised for email in re.findall(r"\S+@\S+", row["text"])
    )
    assert list(email_counts.values()) == [2] and EMAIL_ADDRESS not in email_counts
    assert all(row in deduped for row in pseudonymised if row["doc_id"] < 60) and all(
        row in pseudonymised for row in mixed
    )
    assert Counter(row["source"] for row in mixed) == pytest.approx(
        {"a": 42, "b": 17, "c": 34}, abs=1
    )

    expected_chunks = [
        (row["doc_id"], *chunk)
        for row in mixed
        for chunk in naive.pieces(row["text"], 1024)
    ]
    assert_rows_equal(docs.drop("sequence_id", "offset", "gap"), expected_chunks)

    corpus_pipeline.main([folder, str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert_rows_equal(
        sequences_df.drop("sequence_id"),
        collect_tuples(assemble_sequences(docs).drop("sequence_id")),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_tables(spark, folder, rows):
    df = with_clashing_columns(documents(spark, rows))
    *document_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in document_stages:
        result_df = stage(spark, df, folder)
        result_rows = set(collect_tuples(result_df))
        assert (
            result_df.dtypes == df.dtypes
            and result_rows <= set(collect_tuples(df))
            and bool(result_rows) == bool(rows)
        )
    assert packing_stage(spark, df, folder).filter("piece = 0").count() == len(rows)
