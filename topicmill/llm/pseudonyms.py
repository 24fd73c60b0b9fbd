"""Format-preserving pseudonymisation of PII, using only column expressions.

A value that matches a PII type's pattern and passes its validation is replaced with another valid value in the
same format, chosen by a keyed permutation. The permutation applies to the parsed value rather than its text, so a
card number or date has the same pseudonym in every document and format, and distinct values never collide. No
lookup table or shuffle is needed. Matches that fail validation, such as order numbers, are left unchanged.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    overlay,
    pmod,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from topicmill.functions.expressions import with_pushdown_barrier, let, extract_matches
from topicmill.llm.feistel import FeistelCipher

# A number must not be part of a word, a decimal fraction or a longer sequence of numbers.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
)
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ ()-]{0,2}\d){7,14}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Spark date formats and their regexes. The first format that parses to a valid date is used.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
}
# The 73,049 days from 1900 through 2099, encoded as a two-digit mixed-radix number.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)

_ALPHABET = string.digits + string.ascii_lowercase + string.ascii_uppercase


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    return concat_ws(
        "",
        zip_with(
            split(text, pattern), replacements, lambda gap, new: concat_ws("", gap, new)
        ),
    )


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return extract_matches(value, pattern).cast("array<int>")


def _drop_first(values: Column, n: Column | int) -> Column:
    return F.slice(values, n + 1, size(values))


def _permute_digits(
    cipher: FeistelCipher, digits: Column, prefix_length: Column | int, type_name: str
) -> Column:
    """Permute an array of decimal digits, preserving the first ``prefix_length``."""
    prefix = F.slice(digits, 1, prefix_length)
    radices = array_repeat(lit(10), size(digits))
    tweak = concat_ws("", lit(type_name), prefix.cast("array<string>"))
    return concat(
        prefix, cipher.permute(_drop_first(digits, prefix_length), radices, tweak)
    )


def _with_luhn_digit(body: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = aggregate(
        transform(reverse(body), weight_digit), lit(0), lambda acc, value: acc + value
    )
    return concat(body, array(pmod(-total, 10)))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the Luhn check digit."""

    def build_pseudonym(digits: Column) -> Column:
        body = F.slice(digits, 1, size(digits) - 1)
        permuted = let(_permute_digits(cipher, body, 1, "card"), _with_luhn_digit)
        return when(
            _with_luhn_digit(body) == digits, _replace_matches(value, r"\d", permuted)
        )

    return let(_extract_integers(value), build_pseudonym)


def _iban_remainder(iban: Column) -> Column:
    def accumulate(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(
        extract_matches(regexp_replace(iban, r"^(.{4})(.*)", "$2$1"), "[0-9A-Z]"),
        lit(0),
        accumulate,
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and other letters and recomputing the check digits."""

    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    digits = _extract_integers(overlay(value, lit("00"), 3))
    permuted = _replace_matches(
        value,
        r"\d",
        let(digits, lambda digits: _permute_digits(cipher, digits, 2, "iban")),
    )
    return when(_iban_remainder(value) == 1, let(permuted, set_check_digits))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 001-899 except 666, group 01-99 and serial 0001-9999."""

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    def build_pseudonym(parts: Column) -> Column:
        zero_based = array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )
        is_valid = (array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
        return when(
            is_valid,
            let(
                cipher.permute(zero_based, lit([898, 99, 9999]), lit("ssn")), format_ssn
            ),
        )

    return let(_extract_integers(value, r"\d+"), build_pseudonym)


def _permute_within_ranges(
    cipher: FeistelCipher, numbers: Column, bounds: list[int], tweak: Column
) -> Column:
    """Permute ``numbers`` so that each stays in the same interval between consecutive ``bounds``."""
    lows = transform(
        numbers,
        lambda number: array_max(F.filter(lit(bounds), lambda bound: bound <= number)),
    )
    highs = transform(
        numbers,
        lambda number: array_min(F.filter(lit(bounds), lambda bound: bound > number)),
    )

    def subtract_lows(values: Column) -> Column:
        return zip_with(values, lows, lambda value, low: value - low)

    permuted = let(
        subtract_lows(highs),
        lambda radices: cipher.permute(subtract_lows(numbers), radices, tweak),
    )
    return zip_with(permuted, lows, lambda digit, low: digit + low)


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_integers(value, r"\d+")
    permuted = let(
        octets,
        lambda octets: _permute_within_ranges(
            cipher, octets, [0, 10, 100, 256], lit("ip")
        ),
    )
    return _replace_matches(value, r"\d+", permuted)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the start of the country code.

    A North American number gets the same pseudonym with or without its leading 1.
    """

    def build_pseudonym(digits: Column) -> Column:
        is_north_american = ~value.startswith("+") | (
            (digits[0] == 1) & (size(digits) == 11)
        )
        national = _permute_digits(cipher, F.slice(digits, -10, 10), 0, "phone")
        with_prefix = concat(F.slice(digits, 1, size(digits) - 10), national)
        return when(is_north_american, with_prefix).otherwise(
            _permute_digits(cipher, digits, 2, "phone")
        )

    return _replace_matches(
        value, r"\d", let(_extract_integers(value), build_pseudonym)
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid date from 1900 through 2099 to a date in the same range and format."""
    parsed_dates = {fmt: try_to_date(value, fmt) for fmt in _DATE_FORMATS}
    matched_format = coalesce(
        *(when(day.isNotNull(), fmt) for fmt, day in parsed_dates.items())
    )
    base = _DAY_RADICES[1]

    def build_pseudonym(day: Column) -> Column:
        day_offset = datediff(day, lit(_FIRST_DAY))
        offset_digits = array(floor(day_offset / base), day_offset % base)
        digits = cipher.permute(offset_digits, lit(list(_DAY_RADICES)), lit("date"))
        permuted_day = date_add(
            lit(_FIRST_DAY), let(digits, lambda digits: digits[0] * base + digits[1])
        )
        return when(
            day.between(_FIRST_DAY, _LAST_DAY),
            call_function("date_format", permuted_day, matched_format),
        )

    return let(coalesce(*parsed_dates.values()), build_pseudonym)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise only an email's local part, mapping digits to digits and letters to letters of the same case."""
    mailbox = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    characters = extract_matches(mailbox, "[0-9A-Za-z]")
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    permuted = let(
        numbers,
        lambda numbers: _permute_within_ranges(
            cipher, numbers, [0, 10, 36], lower(domain)
        ),
    )

    def to_char(number: Column, original: Column) -> Column:
        return substr(
            lit(_ALPHABET),
            number + when(original.between("A", "Z"), 27).otherwise(1),
            lit(1),
        )

    return concat_ws(
        "@",
        _replace_matches(
            mailbox, "[0-9A-Za-z]", zip_with(permuted, characters, to_char)
        ),
        domain,
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type: its regex (``shape``) and a function that pseudonymises a match, returning null if it is invalid."""

    name: str
    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    before: str = _LEFT_BOUNDARY
    after: str = _RIGHT_BOUNDARY


# If two patterns match at the same position, the type listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
        before=r"(?<![\w.%+-])",
        after="",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d ?[0-9A-Z]{4}(?: ?(?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: ?[0-9A-Z]{0,2}\d)?",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType("ip", rf"(?:{_OCTET}\.){{3}}{_OCTET}", _pseudonymise_ip_address),
    PiiType(
        "date",
        "|".join(dict.fromkeys(_DATE_FORMATS.values())),
        _pseudonymise_date,
        after=rf"(?:(?=T\d)|{_RIGHT_BOUNDARY})",
    ),
    PiiType(
        "phone", f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}", _pseudonymise_phone
    ),
)


def pseudonymise_text(
    text: Column, key: str, pii_types: tuple[PiiType, ...] = PII_TYPES
) -> Column:
    """Return ``struct<text, replaced>``: the pseudonymised text and its (``kind``, ``pseudonym``) entries in order.

    Anyone with the key can reverse the pseudonyms. So can anyone with the key digest shown in Spark's query plans.
    """
    cipher = FeistelCipher(key)
    pattern = "|".join(
        f"{pii_type.before}(?:{pii_type.shape}){pii_type.after}"
        for pii_type in pii_types
    )

    def pseudonymise_match(value: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            result = struct(
                lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, cipher).alias("pseudonym"),
            )
            return when(value.rlike(rf"\A(?:{pii_type.shape})\z"), result)

        return struct(
            value.alias("original"),
            coalesce(*map(try_pii_type, pii_types)).alias("verdict"),
        )

    def apply_replacements(matches: Column) -> Column:
        replacements = transform(
            matches,
            lambda match: coalesce(match["verdict"]["pseudonym"], match["original"]),
        )
        rewritten = when(
            size(matches) > 0, _replace_matches(text, pattern, replacements)
        ).otherwise(text)
        replaced = F.filter(
            matches["verdict"], lambda result: result["pseudonym"].isNotNull()
        )
        return struct(rewritten.alias("text"), replaced.alias("replaced"))

    # Prefilter: every pattern requires a digit or "@", and checking for those is much faster than the full regex.
    search_text = when(text.rlike("[0-9@]"), text).otherwise("")
    return let(
        transform(extract_matches(search_text, pattern), pseudonymise_match),
        apply_replacements,
    )


def pseudonymise(
    documents: DataFrame, key: str, pii_types: tuple[PiiType, ...] = PII_TYPES
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, leaving all other columns unchanged regardless of their names.

    Each row is processed independently and in full, so duplicates are preserved and empty input produces no rows.
    Null texts, empty texts and texts without PII are unchanged.
    """
    return documents.withColumn(
        "text",
        with_pushdown_barrier(pseudonymise_text(col("text"), key, pii_types)["text"]),
    )


def build_pseudonym_report(
    documents: DataFrame, key: str, pii_types: tuple[PiiType, ...] = PII_TYPES
) -> DataFrame:
    """Like ``pseudonymise``, but return only ``doc_id``, ``text``, ``n_replaced`` and the ``replaced`` array."""
    df = documents.select(
        "doc_id",
        with_pushdown_barrier(pseudonymise_text(col("text"), key, pii_types)).alias(
            "result"
        ),
    )
    return df.select(
        "doc_id",
        "result.text",
        size("result.replaced").alias("n_replaced"),
        "result.replaced",
    )
