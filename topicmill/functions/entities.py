"""Decoding of named entities and numeric character references."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    lit,
    lpad,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from topicmill.functions.expressions import typed_literal, let

_ENTITY_NAME = re.compile(r"[A-Za-z][A-Za-z0-9]*")
_BYTE_ORDER_MARK = "0000FEFF"


def _parse_code_point(reference: Column) -> Column:
    """Parse a numeric reference such as ``#233`` or ``#xE9``; return null if malformed or too long for a code point."""
    decimal = regexp_extract(reference, r"\A#0*+([0-9]{1,7})\z", 1)
    hexadecimal = regexp_extract(reference, r"\A#[xX]0*+([0-9A-Fa-f]{1,6})\z", 1)
    return coalesce(conv(decimal, 10, 10), conv(hexadecimal, 16, 10)).cast("long")


def _decode_code_point(code_point: Column) -> Column:
    """Return the character for a code point, or null if it is invalid.

    A byte order mark is prepended so that an input of U+FEFF is not itself consumed as one.
    """
    utf32 = unhex(concat(lit(_BYTE_ORDER_MARK), lpad(F.hex(code_point), 8, "0")))
    return when(
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
        decode(utf32, "UTF-32"),
    )


def decode_entities(text: Column, entities: Mapping[str, str]) -> Column:
    """Decode ``&#233;``, ``&#xE9;`` and ``&name;`` in a single pass, leaving unknown and invalid ones unchanged.

    ``entities`` maps case-sensitive entity names to their characters. Decoding is not recursive.
    """
    valid_entities = {
        name: char for name, char in entities.items() if _ENTITY_NAME.fullmatch(name)
    }
    entity_map = typed_literal(valid_entities, "map<string,string>")

    def decode_leading_entity(segment: Column, index: Column) -> Column:
        name = substring_index(segment, ";", 1)
        end = instr(segment, ";")
        char = when(
            segment.startswith("#"), let(_parse_code_point(name), _decode_code_point)
        ).otherwise(entity_map[name])
        decoded = when(end > 0, concat(char, substr(segment, end + 1)))
        return when(index == 0, segment).otherwise(
            coalesce(decoded, concat(lit("&"), segment))
        )

    return array_join(transform(split(text, "&"), decode_leading_entity), "")
