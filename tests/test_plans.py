"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import awkward
from tests.support import configured, write_files
from topicmill.operators.ranking import top_per_group
from topicmill.operators.revisions import latest_edits
from topicmill.plans.dump_jobs import clean_records
from topicmill.queries import get_reports
from topicmill.sources.dumps import read_records
from topicmill.sources.tables import read_texts
from topicmill.sources.wikitext_files import read_wikitext_files

NARROW_QUERIES = """
    page_plain_text strip_hidden_markup strip_templates strip_inline_markup mask_unhandled_blocks render_links
    layout_blocks decode_entities html_tags_strip wrap_text section_outline section_documents external_link_list
    strip_numbers word_tokens stemmed_text stop_word_filter distinct_terms
""".split()


@pytest.fixture(scope="module")
def well_split(spark, awkward_data, tmp_path_factory):
    """Copy the edge-case tables, replicating each text table into one file per core."""
    data_dir = tmp_path_factory.mktemp("well_split")
    for table in Path(awkward_data.path).glob("*.parquet"):
        (data_dir / table.name).mkdir()
        is_lookup = table.stem in ("stop_words", "char_entities")
        for file_index in range(
            1 if is_lookup else spark.sparkContext.defaultParallelism
        ):
            shutil.copy(table, data_dir / table.name / f"{file_index}.parquet")
    return str(data_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of_report(spark, well_split, plan_of):
    return lambda name: plan_of(get_reports()[name](spark, well_split))


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_avoid_shuffles_and_python_udfs(plan_of_report, name):
    assert not re.search("Exchange|Python|Arrow", plan_of_report(name))


def test_dump_is_parsed_and_converted_once_despite_downstream_filters(
    spark, awkward_data, tmp_path, plan_of
):
    dump_dir = write_files(tmp_path, {"a.xml": awkward.record(1, "A", "x")})
    plan = plan_of(clean_records(read_records(spark, dump_dir), awkward_data.lexicon))
    assert (
        plan.count("from_xml("),
        plan.count("<WtDefinitionList />"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("name", ["page_plain_text", "page_filter_funnel"])
def test_conversion_resolves_within_half_the_analyzer_iteration_limit(
    spark, plan_of_report, name
):
    with configured(spark, {"spark.sql.analyzer.maxIterations": 50}):
        assert plan_of_report(name)


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(plan_of_report):
    plan = plan_of_report("section_outline")
    assert "IsNotNull(revision.text)" in plan
    assert "ReadSchema: struct<page_id:bigint,revision:struct<text:string>>" in plan


def test_term_frequencies_shuffle_once_and_read_only_text_column(plan_of_report):
    plan = plan_of_report("vocabulary_top_terms")
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_per_page_template_counts_add_no_extra_shuffle(plan_of_report):
    assert plan_of_report("template_usage").count("Exchange") == 1


def test_single_row_group_is_repartitioned(spark, sample):
    assert read_texts(spark, sample.path, "articles").rdd.getNumPartitions() > 1


def test_latest_edits_applies_window_group_limit_before_shuffle(
    spark, awkward_data, plan_of
):
    plan = plan_of(latest_edits(read_texts(spark, awkward_data.path, "page_revisions")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_per_group_salts_keys_for_large_limits(spark, plan_of):
    df = spark.range(10).withColumn("group", col("id") % 2)
    plan = plan_of(top_per_group(df, ["group"], ["id"], 5000, "place"))
    assert [
        keys.count("#") for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ] == [1, 2]


def test_revision_terms_are_not_broadcast(plan_of_report):
    assert "Broadcast" not in plan_of_report("revision_term_changes")


def test_export_is_read_once_and_only_names_are_shuffled(spark, tmp_path, plan_of):
    plan = plan_of(
        read_wikitext_files(
            spark, write_files(tmp_path, {"A.wikitext": "a", "B.wikitext": ""})
        )
    )
    assert "wikitext" not in plan[plan.index("Exchange") :]
