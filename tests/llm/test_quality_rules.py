import re

import numpy as np
import pytest

from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples
from topicmill.llm import quality_rules, quantile_sketch, queries


def test_counts_and_verdicts_on_sample_data(spark, sample):
    verdicts_df = queries.rule_verdicts(spark, sample.path)
    expected = [
        (row["doc_id"], *naive.text_counts(row["text"]))
        for row in sample.rows("documents")
    ]
    assert_rows_equal(verdicts_df.drop("kept", "outliers"), expected)

    labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    rows = collect_dicts(verdicts_df)
    assert not any(row["kept"] for row in rows if row["base_failed"])
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.99


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:3], []],
    ids=["odd", "no words", "empty"],
)
def test_evaluates_and_filters_edge_case_inputs(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    keep_mask = [
        not naive.text_counts(row[1])[-1] and not row[1].isupper() for row in rows
    ]
    expected = [
        (row[0], *naive.text_counts(row[1]), is_kept)
        for row, is_kept in zip(rows, keep_mask)
    ]
    assert_rows_equal(
        quality_rules.evaluate_documents(docs_df).drop("outliers"), expected
    )
    assert_rows_equal(
        quality_rules.filter_by_quality(docs_df),
        [row for row, is_kept in zip(collect_tuples(docs_df), keep_mask) if is_kept],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_executed_plan(quality_rules.compute_document_metrics(docs_df)),
    )


def test_thresholds_adapt_to_language_and_source(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", " | ")

    rows = [(n, prose(n), "en", "news") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), "en", "tables") for n in range(200, 260)]
    rows += [(n, make_symbol_heavy_text(n), "xx", f"tiny {n}") for n in range(260, 320)]
    outlier_rows = [
        (1000, make_symbol_heavy_text(0), "en", "news"),
        (1001, make_symbol_heavy_text(1), "en", "tiny"),
    ]
    rejected_df = quality_rules.evaluate_documents(
        documents(spark, rows + outlier_rows)
    ).where("NOT kept")
    assert_rows_equal(rejected_df.select("doc_id"), [(1000,), (1001,)])
    assert all("symbol_share" in row["outliers"] for row in collect_dicts(rejected_df))


def test_merged_sketches_match_global_sketch_and_respect_error_bound(spark):
    values = [*np.random.default_rng(0).lognormal(0, 3, 3000).tolist(), *[0.0] * 200]
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    values_df = create_df(spark, rows, "k string, part int, v double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["k", "part"], "v"), ["k"]
    )
    assert_rows_equal(
        merged_df, collect_tuples(quantile_sketch.sketch(values_df, ["k"], "v"))
    )

    quantiles = {"least": 0.01, "lower": 0.25, "middle": 0.5, "most": 1.0}
    ((_, n_values, *estimates),) = collect_tuples(
        quantile_sketch.estimate_quantiles(merged_df, ["k"], quantiles)
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert n_values == len(values)
    assert estimates == pytest.approx(
        exact,
        rel=quantile_sketch.RELATIVE_ERROR,
        abs=2 * quantile_sketch.MIN_INDEXABLE_VALUE,
    )
