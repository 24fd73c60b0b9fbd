"""Tests for PII pseudonymisation. All numbers, dates and addresses here are synthetic or published format examples."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_documents_from_texts,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples
from topicmill.llm import pseudonyms, queries
from topicmill.llm.feistel import FeistelCipher

KEY = "a key made up for the test"


def digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


VALID_PII = {
    "card": (
        passes_luhn,
        [
            "4111111111111111",
            "5500 0000 0000 0004",
            "3782-822463-10005",
            "4222222222222",
        ],
    ),
    "iban": (
        is_iban,
        [
            "DE89 3704 0044 0532 0130 00",
            "GB82WEST12345698765432",
            "BE68 5390 0754 7034",
        ],
    ),
    "ssn": (
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
        ["078-05-1120", "899-99-9999"],
    ),
    "ip": (ipaddress.ip_address, ["192.0.2.17", "255.255.255.255", "10.20.30.40"]),
    "date": (date.fromisoformat, ["2024-02-29", "1900-01-01", "2099-12-31"]),
    "phone": (
        bool,
        [
            "+1 (202) 555-0143",
            "202-555-0143",
            "(202) 555-0143",
            "+44 20 7946 0958",
            "+4930901820",
        ],
    ),
    "email": (
        lambda value: value.endswith("example.com"),
        ["Ann.Lee42@mail8.example.com", "xyz+tag@example.com"],
    ),
}
INVALID_PII = """
    4111111111111112 DE00370400440532013000 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 2023-02-29 1850-01-01
    31.04.2020 0.4111111111111111 x4111111111111111 version 4.0 12345 1999 @home a@b
"""


def pseudonymise_texts(spark, texts, key=KEY):
    return [
        row[1]
        for row in sorted(
            collect_tuples(
                pseudonyms.pseudonymise(
                    create_documents_from_texts(spark, texts).repartition(2), key
                )
            )
        )
    ]


def test_feistel_cipher_permutes_its_domain(spark):
    domain = [list(point) for point in product(range(3), range(7), range(10))]
    df = create_df(spark, [(point,) for point in domain], "digits array<int>")
    permuted_cols = [
        FeistelCipher(KEY).permute(col("digits"), lit([3, 7, 10]), lit(tweak))
        for tweak in "ab"
    ]
    originals, permuted_a, permuted_b = zip(
        *collect_tuples(df.select("digits", *permuted_cols))
    )
    assert sorted(permuted_a) == sorted(permuted_b) == domain
    assert (
        sum(a == b or a == c for a, b, c in zip(permuted_a, permuted_b, originals)) < 10
    )


def test_pseudonyms_preserve_format_and_validity(spark):
    cases = [
        (kind, is_valid, value)
        for kind, (is_valid, values) in VALID_PII.items()
        for value in values
    ]
    df = create_documents_from_texts(
        spark, [f"See ({value}), or {value}." for *_, value in cases]
    )
    report = sorted(
        collect_dicts(pseudonyms.build_pseudonym_report(df, KEY)),
        key=lambda row: row["doc_id"],
    )
    for (kind, is_valid, value), row in zip(cases, report, strict=True):
        pseudonym = row["replaced"][0]["pseudonym"]
        assert row["replaced"] == [{"kind": kind, "pseudonym": pseudonym}] * 2
        assert row["text"] == f"See ({pseudonym}), or {pseudonym}."
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )


def test_invalid_pii_is_unchanged(spark):
    assert pseudonymise_texts(spark, [INVALID_PII]) == [INVALID_PII]


def test_pseudonyms_are_consistent_across_formats(spark):
    original_date = date(1987, 11, 23)
    formats = [
        "%Y-%m-%dT10:00",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    dates = pseudonymise_texts(spark, [original_date.strftime(fmt) for fmt in formats])
    assert (
        len(
            {datetime.strptime(text, fmt).date() for text, fmt in zip(dates, formats)}
            | {original_date}
        )
        == 2
    )

    cards = pseudonymise_texts(
        spark, ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    )
    phones = pseudonymise_texts(
        spark, ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "1-202-555-0143"]
    )
    emails = pseudonymise_texts(spark, ["ann.lee@example.com", "Ann.Lee@Example.com"])
    assert (
        len({*map(digits, cards)})
        == len({digits(phone)[-10:] for phone in phones})
        == 1
    )
    assert emails[0] == emails[1].lower()
    assert (
        pseudonymise_texts(spark, ["4111111111111111"], key="another made-up key")
        != cards[:1]
    )


def test_distinct_values_have_no_pseudonym_collisions(spark):
    dates = [str(date(1990, 1, 1) + timedelta(offset)) for offset in range(3000)]
    assert len(set(pseudonymise_texts(spark, [" ".join(dates)])[0].split())) == len(
        dates
    )


def test_replaces_adjacent_values_at_end_of_long_text(spark):
    values = ["ann@example.com", "+1 (202) 555-0143", "4111111111111111", "192.0.2.17"]
    prefix = prose(1, 50_000) + "1" * 50_000 + " " + "a." * 50_000 + "\n"
    *individual_results, combined_result = pseudonymise_texts(
        spark, [*values, prefix + " ".join(values)]
    )
    assert combined_result == prefix + " ".join(individual_results)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_tables_are_unchanged(spark, rows):
    df = with_clashing_columns(documents(spark, rows))
    assert_rows_equal(pseudonyms.pseudonymise(df, KEY), collect_tuples(df))
    assert_rows_equal(
        pseudonyms.build_pseudonym_report(df, KEY), [(*row[:2], 0, []) for row in rows]
    )


def test_replaces_only_pii_in_sample_data(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    result_df = queries.pseudonymised_texts(spark, sample.path)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    texts_by_id = {row["doc_id"]: row["text"] for row in collect_dicts(result_df)}
    for row in sample.rows("documents"):
        assert pii_pattern.split(texts_by_id[row["doc_id"]]) == pii_pattern.split(
            row["text"]
        )
        for value in pii_pattern.findall(row["text"]):
            is_invalid_card = value.isdigit() and not passes_luhn(value)
            assert (value in texts_by_id[row["doc_id"]]) == is_invalid_card
