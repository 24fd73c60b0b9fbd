"""Pre-run checks on dump files: completeness, duplicate ids and schema profiling."""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, isnotnull, lit, when

from topicmill.sources.dumps import parse_element_tree
from topicmill.sources.storage import materialise

# From narrowest to widest; a field has the widest type among its occurrences.
_VALUE_TYPES = ("empty", "long", "string", "struct")
_LONG_PATTERN = re.compile(r"-?[0-9]{1,18}")
_FIELD_COUNT_SCHEMA = (
    "field_path string, occurrences bigint, type_no bigint, n_records bigint"
)


def audit_files(file_names: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count parsed records by category for each file in ``file_names``; files without records get zeros.

    ``n_repeated`` is the number of valid records minus those with a unique id. A unique id belongs to exactly
    one file, so no join back to the records is needed and heavily duplicated ids cause no skew.
    """
    text = col("text")
    kind = (
        when(isnotnull("problem"), "bad")
        .when(text.isNull(), "no_text")
        .when(text == "", "empty_text")
    )
    records = materialise(
        parsed.select("file_name", "page_id", kind.otherwise("with_text").alias("kind"))
    )

    valid_records = records.filter("kind != 'bad'")
    id_counts = valid_records.groupBy("page_id").agg(
        count("*").alias("copies"), F.min("file_name").alias("file_name")
    )
    unique = id_counts.filter("copies = 1").selectExpr("file_name", "'unique' AS kind")
    combined = (
        records.drop("page_id")
        .unionByName(unique)
        .unionByName(file_names, allowMissingColumns=True)
    )

    counts = {
        name: count_if(col("kind") == name)
        for name in ("bad", "no_text", "empty_text", "with_text")
    }
    n_records = sum(counts.values())
    return combined.groupBy("file_name").agg(
        n_records.alias("n_records"),
        *(n.alias(f"n_{name}") for name, n in counts.items()),
        (n_records - counts["bad"] - count_if(col("kind") == "unique")).alias(
            "n_repeated"
        ),
    )


def _infer_type_index(value: str | None) -> int:
    return _VALUE_TYPES.index(
        "empty" if not value else "long" if _LONG_PATTERN.fullmatch(value) else "string"
    )


def _iter_fields(record: str) -> Iterator[tuple[str, int]]:
    """Yield the path and type index of each element and attribute below the root; skip malformed records."""
    root = parse_element_tree(record)
    stack = [] if root is None else [(child.tag, child) for child in root]
    while stack:
        path, element = stack.pop()
        yield path, (
            _VALUE_TYPES.index("struct")
            if len(element)
            else _infer_type_index(element.text)
        )
        yield from (
            (f"{path}/@{name}", _infer_type_index(value))
            for name, value in element.items()
        )
        stack.extend((f"{path}/{child.tag}", child) for child in element)


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for record in batch["record"].to_pylist():
            fields = sorted(_iter_fields(record))
            widest_types = dict(fields)
            counts.update(
                (path, n, widest_types[path])
                for path, n in Counter(path for path, _ in fields).items()
            )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(
                columns, ["field_path", "occurrences", "type_no", "n_records"]
            )


def profile_schema(records: DataFrame) -> DataFrame:
    """Return the frequency and type of every element and attribute path in the well-formed records.

    Spark's XML schema inference provides no counts, so each task traverses its own records.
    """
    partial_counts = records.select("record").mapInArrow(
        _count_fields, _FIELD_COUNT_SCHEMA
    )
    return partial_counts.groupBy("field_path").agg(
        F.sum("n_records").alias("n_records"),
        F.max("occurrences").cast("int").alias("max_per_record"),
        get(lit(list(_VALUE_TYPES)), F.max("type_no").cast("int")).alias("value_type"),
    )
