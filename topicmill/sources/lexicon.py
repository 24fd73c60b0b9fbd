"""Lookup lists for text processing: stop words and named character entities."""

import json
from dataclasses import dataclass
from html.entities import name2codepoint

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Row, SparkSession

from topicmill.sources import storage
from topicmill.sources.tables import SCHEMAS, table_path

# The lists are embedded in the query plan as literals, so their size is checked on read.
MAX_LIST_ROWS = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Lowercase stop words and named character entities as ``(name, character)`` pairs."""

    stop_words: frozenset[str] = frozenset()
    entities: frozenset[tuple[str, str]] = frozenset()

    @property
    def glyphs(self) -> dict[str, str]:
        """Mapping from entity name to character."""
        return dict(sorted(self.entities))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write both lists to ``directory`` as JSON, alongside the results computed with them."""
        payload = {"stop_words": sorted(self.stop_words), "entities": self.glyphs}
        storage.write_text(spark, f"{directory}/lexicon.json", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Lexicon":
        """Load a lexicon written by ``save``."""
        payload = json.loads(storage.read_text(spark, f"{directory}/lexicon.json"))
        return cls(
            frozenset(payload["stop_words"]), frozenset(payload["entities"].items())
        )


def english_lexicon() -> Lexicon:
    """Build a lexicon from Spark's English stop words and the XHTML entities. Requires an active session."""
    entities = {
        (name, chr(codepoint)) for name, codepoint in name2codepoint.items()
    } | {("apos", "'")}
    return Lexicon(
        frozenset(StopWordsRemover.loadDefaultStopWords("english")), frozenset(entities)
    )


def _read_list(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    rows = df.take(MAX_LIST_ROWS + 1)
    if len(rows) > MAX_LIST_ROWS:
        raise ValueError(f"{name} has more than {MAX_LIST_ROWS} rows")
    return rows


def read_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Read the ``stop_words`` table as a set of lowercased words."""
    return frozenset(
        row.word.lower() for row in _read_list(spark, data_dir, "stop_words")
    )


def read_entities(spark: SparkSession, data_dir: str) -> frozenset[tuple[str, str]]:
    """Read the ``char_entities`` table as a set of ``(name, character)`` pairs."""
    return frozenset(
        (row.entity, row.glyph) for row in _read_list(spark, data_dir, "char_entities")
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the stop words and entities from a data directory."""
    return Lexicon(read_stop_words(spark, data_dir), read_entities(spark, data_dir))
