"""Split XML page dumps into records and parse the records into validated pages.

A record starts at each ``<page>`` and ends with the next ``</page>``, unless it is truncated by another
``<page>`` or the end of the file. Records are split as text before parsing, so a malformed record
never affects adjacent ones.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import getitem
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    from_xml,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType

from topicmill.functions.expressions import with_pushdown_barrier, let, percent_decode
from topicmill.sources import storage

ROW_TAG = "page"
# Numbers are declared as strings and validated here, because the XML parser would accept " 1" or "+1".
PAGE_SCHEMA = "title string, ns string, id string, revision struct<text: string>"

_START, _END = f"<{ROW_TAG}>", f"</{ROW_TAG}>"
# Hadoop's line reader splits a file of any size at this separator, plain or bzip2-compressed.
TEXT_OPTIONS = {"lineSep": _START, "recursiveFileLookup": "true"}
_COMPRESSED_FILE_PATTERN = r"\.(?:bz2|deflate|gz|lz4|snappy|zst)\z"

_FIELDS = ("title", "ns", "id", "revision.text")
# Input that Spark's parser mishandles: field tags with different casing or a prefix, and markup inside a field value.
_PYTHON_FALLBACK_PATTERN = (
    r"<(?:(?!(?:title|ns|id|revision|text)[\s/>])(?:[\w.-]++:)?(?iu:title|ns|id|revision|text|_malformed)[\s/>]"
    r"""|(?:title|ns|id|text)(?:\s++[^\s=<>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+>[^<]*+<(?!/))"""
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}


def _reconstruct_record(fragment: Column) -> Column:
    end_tag = when(fragment.contains(_END), _END).otherwise("")
    return concat(lit(_START), substring_index(fragment, _END, 1), end_tag)


def _running_totals(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield the cumulative line length within each split, given batches of split ids and line lengths."""
    current_split_id, total = None, 0
    for split_ids, lengths in batches:
        totals = []
        for split_id, length in zip(
            split_ids.to_numpy().tolist(), lengths.to_numpy().tolist()
        ):
            current_split_id, total = split_id, length + (
                total if split_id == current_split_id else 0
            )
            totals.append(total)
        yield pa.array(totals, pa.int64())


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, block_start, record)`` from a batch or stream of text read with ``TEXT_OPTIONS``.

    ``block_start`` is the byte offset of the file split containing the record. A file's first line is the header
    before its first record and can only be identified by position. Spark has no expression for that, so a Python UDF
    sums the line lengths without receiving the text. A start tag at the very end of a file produces no line. That
    empty record is restored only where its position reveals it: in an uncompressed file with a single split.
    """
    metadata = col("_metadata")
    line_length = octet_length("value") + len(_START)
    running_total = arrow_udf(_running_totals, LongType()).asNondeterministic()
    with_offsets = lines.select(
        percent_decode(metadata["file_name"]).alias("file_name"),
        metadata["file_block_start"].alias("block_start"),
        metadata["file_size"].alias("file_size"),
        "value",
        running_total(
            xxhash64(metadata["file_path"], metadata["file_block_start"]), line_length
        ).alias("total"),
    )
    end_offset = when(col("block_start") == 0, col("total"))
    has_trailing_start_tag = (end_offset == col("file_size")) & ~col("file_name").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    records = array(
        when(~end_offset.eqNullSafe(line_length), _reconstruct_record(col("value"))),
        when(has_trailing_start_tag, _START),
    )
    return with_offsets.select(
        "file_name", "block_start", explode(records).alias("record")
    ).filter("record IS NOT NULL")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``(path, length)`` for the non-empty dump files at a file, directory or glob path without opening them."""
    return spark.read.load(location, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )


def read_records(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read records from one or more files, directories or globs."""
    return storage.repartition_if_skewed(
        lines_to_records(spark.read.options(**TEXT_OPTIONS).text(location))
    )


def read_listed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read records from the given ``list_files`` paths, escaping any glob characters in them."""
    return read_records(
        spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split whole files, given as ``(file_name, xml_text)``, into ``(file_name, record)`` rows."""
    fragments = files.select(
        "file_name", posexplode(split("xml_text", _START)).alias("piece_no", "piece")
    )
    return fragments.filter("piece_no > 0").select(
        "file_name", _reconstruct_record(col("piece")).alias("record")
    )


def _parse_integer(text: Column, data_type: str) -> Column:
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))


def parse_element_tree(record: str) -> Element | None:
    """Parse a record without namespace processing and return its root element, or None if it is malformed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    try:
        parser.Parse(record, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _parse_fields_in_python(records: pa.Array) -> pa.Array:
    """Extract the text of each record's fields, or null if it is malformed. Repeated tags use the last occurrence."""

    def extract_text(element: Element | None, path: str) -> str | None:
        for tag in path.split("."):
            element = (
                None
                if element is None
                else next((child for child in element[::-1] if child.tag == tag), None)
            )
        return None if element is None else "".join(element.itertext())

    pages = (
        parse_element_tree(record) if record else None for record in records.to_pylist()
    )
    values = [
        None if page is None else [extract_text(page, path) for path in _FIELDS]
        for page in pages
    ]
    return pa.array(values, pa.list_(pa.string()))


def _parse_fields(record: Column) -> Column:
    """Parse fields with Spark, falling back to ``_parse_fields_in_python`` for the rare records it mishandles."""

    def to_field_array(page: Column) -> Column:
        # XML forbids these two characters, but Spark's parser accepts them.
        has_noncharacter = record.contains("\ufffe") | record.contains("\uffff")
        is_well_formed = (
            page.isNotNull() & page["_malformed"].isNull() & ~has_noncharacter
        )
        return when(
            is_well_formed,
            array(*(reduce(getitem, path.split("."), page) for path in _FIELDS)),
        )

    needs_fallback = col("is_unusual")
    python_values = arrow_udf(_parse_fields_in_python, ArrayType(StringType()))(
        when(needs_fallback, make_valid_utf8(record))
    )
    spark_values = let(
        from_xml(record, f"{PAGE_SCHEMA}, _malformed string", _XML_OPTIONS),
        to_field_array,
    )
    return when(needs_fallback, python_values).when(record.endswith(_END), spark_values)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``page_id``, ``ns``, ``title``, ``text`` and ``problem``, which is null for a valid record.

    A valid record is well-formed XML with a title and a 64-bit id. Only invalid records retain the raw ``record``.
    """
    record, values = col("record"), col("values")
    title, ns, page_id, text = (values[index] for index in range(len(_FIELDS)))
    validation_error = (
        when(~record.endswith(_END), "cut short")
        .when(values.isNull(), "malformed XML")
        .when(title.isNull(), "no title")
        .when(page_id.isNull(), "no id")
        .when(_parse_integer(page_id, "bigint").isNull(), "invalid id")
    )
    fields = {
        "page_id": _parse_integer(page_id, "bigint"),
        "ns": _parse_integer(ns, "int"),
        "title": title,
        "text": when(isnull("problem"), text),
        "record": when(isnotnull("problem"), record),
    }
    parsed = records.withColumn(
        "is_unusual", record.rlike(_PYTHON_FALLBACK_PATTERN)
    ).withColumn("values", _parse_fields(record))
    parsed = parsed.withColumn("values", with_pushdown_barrier(values))
    return (
        parsed.withColumn("problem", validation_error)
        .withColumns(fields)
        .drop("is_unusual", "values")
    )
