"""Helpers shared by the tests."""

import math
from collections import defaultdict
from contextlib import contextmanager
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.naive import terms
from topicmill.operators.documents import apply_rules
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.tables import SCHEMAS, table_path


class DataFolder:
    """A directory of Parquet tables, read as plain Python rows for the reference implementations."""

    def __init__(self, directory):
        self.path = str(directory)

    def table(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name):
        rows = self.table(name).to_pylist()
        return [
            (
                {**row, "text": (row["revision"] or {}).get("text")}
                if "revision" in row
                else row
            )
            for row in rows
        ]

    def with_text(self, name):
        return [row for row in self.rows(name) if row["text"] is not None]

    @cached_property
    def glyphs(self):
        return {row["entity"]: row["glyph"] for row in self.rows("char_entities")}

    @cached_property
    def stop_words(self):
        return frozenset(row["word"].lower() for row in self.rows("stop_words"))

    @property
    def lexicon(self):
        return Lexicon(self.stop_words, frozenset(self.glyphs.items()))

    @cached_property
    def articles(self):
        return [
            {**row, "terms": terms.terms(row["text"], self.stop_words)}
            for row in self.with_text("articles")
        ]

    @cached_property
    def term_ids(self):
        return terms.term_ids(row["terms"] for row in self.articles)

    def page_terms(self, wikitext):
        return terms.page_terms(wikitext, self.glyphs, self.stop_words)


def collect_tuples(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def assert_rows_equal(df, expected):
    """Assert that `df` has exactly the expected rows in any order. Floats use a relative tolerance of 1e-9."""

    def sort_key(row):
        return [str(value) for value in row if not isinstance(value, float)]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        normalised_row = [
            b if isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9) else a
            for a, b in zip(actual_row, expected_row)
        ]
        assert (len(actual_row), *normalised_row) == (len(expected_row), *expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, dataset):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(table_path(dataset.path, table)).create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, (row.values() for row in expected.to_pylist()))


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def create_df(spark, rows, schema):
    """Create a DataFrame from local rows, using Arrow to avoid starting Python workers."""
    columns = spark.createDataFrame([], schema).columns
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)}),
        schema,
    )


def apply_column_functions(spark, funcs, texts):
    """Apply a column function, or a tuple of them in order, to each text inside Spark tasks."""
    df = create_df(spark, list(enumerate(texts)), "place int, text string").repartition(
        4
    )
    return [
        result
        for _, result in sorted(
            collect_tuples(apply_rules(df, [funcs] if callable(funcs) else funcs))
        )
    ]


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_files(directory, contents):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def file_listing(directory):
    return {
        (str(path), path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }
