"""Text preprocessing: number removal, lowercasing, tokenisation and stop word removal."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    length,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    when,
)

from topicmill.functions.expressions import extract_matches, null_if_empty

# A number, including its separators and trailing whitespace.
NUMBER = r"[0-9][0-9]*+(?:[.,][0-9]++)*+\s*+"
# Punctuation that does not end a word when it appears between two word characters.
WORD_JOINERS = ".:'’‘·‧․"
MAX_WORD_LENGTH = 255

_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"
# The leading ranges are a fast path that avoids Unicode table lookups for most text.
_NO_IDEOGRAPH = r"[\x00-\x{2E7F}[^\p{IsHan}\p{IsHiragana}]]"
_LETTERS = rf"(?:[a-z]+|[{_WORD_CHARACTER}&&{_NO_IDEOGRAPH}]+)++"
_WORD = rf"{_LETTERS}(?:[{WORD_JOINERS}]{_LETTERS})*+|{_WORD_CHARACTER}"
# Match a run of single-spaced ASCII words at once, which is much cheaper than one match per word.
_PHRASE = rf"((?:(?>[a-z]+) (?=[a-z]))*+(?:{_WORD}))[ ,.]*"


def normalise(text: Column) -> Column:
    """Remove numbers and their trailing whitespace, then lowercase the text."""
    return lower(regexp_replace(text, NUMBER, ""))


def _remove_long_words(phrase: Column) -> Column:
    valid_words = F.filter(
        split(phrase, " "), lambda word: length(word) <= MAX_WORD_LENGTH
    )
    return when(octet_length(phrase) <= MAX_WORD_LENGTH, phrase).otherwise(
        null_if_empty(array_join(valid_words, " "))
    )


def spaced_words(text: Column) -> Column:
    """Return the normalised words of a text in order, joined by single spaces.

    ``don't`` and ``e.g`` are single words, as is every Han or Hiragana character. Punctuation,
    symbols and words longer than ``MAX_WORD_LENGTH`` are dropped.
    """
    return array_join(
        transform(extract_matches(normalise(text), _PHRASE, 1), _remove_long_words), " "
    )


def split_at_spaces(text: Column) -> Column:
    """Split the output of ``spaced_words`` into an array of tokens."""
    return array_remove(split(text, " "), "")


def words(text: Column) -> Column:
    """Tokenise the text into an array using the rules of ``spaced_words``."""
    return split_at_spaces(spaced_words(text))


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove tokens found in the lowercase ``stop_words``, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))
