"""Tests for the shared temp directory, commits and size limit validation."""

import gzip
import random
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, configured, file_listing, create_df
from topicmill.operators.vocabulary import MAX_VOCABULARY_SIZE, Vocabulary, rank_terms
from topicmill.parallel import map_concurrently
from topicmill.plans.saved_vocabulary import load_vocabulary
from topicmill.plans.scoring import load_model
from topicmill.sources import lexicon, storage
from topicmill.sources.commits import KeyedTable, Output


def local_folder(uri):
    return Path(urlparse(uri).path)


def assert_intermediate_results_written_to(spark, directory):
    for persist in (storage.materialise, lambda df: storage.store_table(df, "numbers")):
        files_before = file_listing(directory)
        assert persist(spark.range(3)).count() == 3
        assert file_listing(directory) - files_before


def test_intermediate_results_are_written_to_shared_temp_dir(spark):
    assert_intermediate_results_written_to(
        spark, local_folder(storage.get_shared_temp_dir(spark))
    )


def test_explicit_checkpoint_dir_overrides_config(spark, tmp_path):
    original_dir = storage.get_shared_temp_dir(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert_intermediate_results_written_to(spark, tmp_path)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def make_session_without_storage_dir(master, configured_dir):
    session = Mock(
        **{
            "conf.get.return_value": configured_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_shared_temp_dir_is_read_from_config():
    session = make_session_without_storage_dir("yarn", "hdfs:///scratch")
    storage.get_shared_temp_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_temp_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_temp_dir(make_session_without_storage_dir(master, None))


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = storage.IterationCheckpoint("doubling")
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.store(df.selectExpr("2 * id AS id"))
    assert_rows_equal(df, [(0,), (8,), (16,)])
    assert (
        len(list(local_folder(storage.get_shared_temp_dir(spark)).glob("doubling-*")))
        == 1
    )


@pytest.mark.parametrize(
    ("name", "pack", "is_shuffled"),
    [("a.txt", bytes, False), ("a.txt.gz", gzip.compress, True)],
)
def test_only_unsplittable_input_is_repartitioned(
    spark, tmp_path, name, pack, is_shuffled
):
    (tmp_path / name).write_bytes(
        pack(random.Random(0).randbytes(1 << 20).hex("\n", 40).encode())
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1 << 15}):
        lines_df = spark.read.text(str(tmp_path))
        result_df = storage.repartition_if_skewed(lines_df)
        assert (result_df is not lines_df) == is_shuffled
        assert result_df.rdd.getNumPartitions() >= min(
            spark.sparkContext.defaultParallelism, 16
        )


def test_current_lists_only_completed_commits_since_last_full_commit(spark, output):
    target = Output(spark, output)
    assert (target.current(), target.last_number()) == ([], -1)
    for commit_number in range(12):
        with target.commit(full=commit_number in (0, 9)):
            pass
    with pytest.raises(KeyError), target.commit(full=True):
        raise KeyError
    assert ([commit.number for commit in target.current()], target.last_number()) == (
        [9, 10, 11],
        11,
    )


def test_output_rejects_path_with_glob_characters(spark, output):
    with pytest.raises(ValueError, match="glob"):
        Output(spark, f"{output}[1]")


def test_concurrent_write_conflict_rejects_later_commit(spark, output):
    target = Output(spark, output)
    with pytest.raises(RuntimeError, match="another job"), target.commit(full=True):
        with target.commit(full=True) as successful_commit:
            pass
    assert target.current() == [successful_commit]


@pytest.mark.parametrize("compact", [False, True])
def test_upsert_updates_inserts_and_deletes_by_key(spark, output, compact):
    table = KeyedTable(
        Output(spark, output), "stock", "item", "item string, amount int"
    )
    batches = (
        [("a", 1), ("b", 2), ("c", 3)],
        [("a", 0), ("b", 5)],
        [("a", 7), ("c", 0), ("d", 4)],
    )
    for batch_id, changes in enumerate(batches):
        changes_df = create_df(spark, changes, table.schema)
        with table.output.commit(full=batch_id == 0 or compact) as commit:
            table.upsert(commit, changes_df, delete=changes_df["amount"] == 0)
    assert_rows_equal(table.read(), [("a", 7), ("b", 5), ("d", 4)])


@pytest.mark.parametrize("load", [load_vocabulary, load_model])
def test_loading_uncommitted_output_raises(spark, output, load):
    with pytest.raises(FileNotFoundError, match="no finished"):
        load(spark, output)


def test_lookup_tables_too_large_to_broadcast_are_rejected(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_LIST_ROWS", 3)
    with pytest.raises(ValueError, match="stop_words has more than 3 rows"):
        lexicon.read_lexicon(spark, awkward_data.path)
    with pytest.raises(ValueError, match="more than 3 terms"):
        Vocabulary.from_table(spark.range(4).toDF("term_id"), max_size=3)
    with pytest.raises(ValueError, match="vocabulary size"):
        rank_terms(spark.range(0), MAX_VOCABULARY_SIZE + 1)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(lambda size: spark.range(size).count(), [30, 1, 20]) == [
        30,
        1,
        20,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(lambda x: 1 / x, [1, 0])
