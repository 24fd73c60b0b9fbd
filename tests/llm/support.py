"""Test data and helpers. All texts, including any PII, are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally.
CLASHING_NAMES = """
    key row size document place copies source_rank fingerprint group rank shard score predicted label lot words lines
    kept scope result piece start length ids offset sequence_id digest original in_target block norm salt lists part
""".split()

_SYLLABLES = "ka lo mi ne ru sa te vo an el is or un ber chen dro".split()


def prose(seed, n_words=120):
    """Generate lines of sentences made of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed, n_words=120):
    """Generate low-quality text with symbol noise, all-caps words or repeated words, depending on the seed."""
    corrupt = (
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 4),
    )[seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split()))
        for line in prose(seed, n_words).split("\n")
    )


# Covers nulls in every column; empty, blank, very short and very long texts; duplicate texts; and duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one", "en", "B"),
    (5, "One TWO", "en", "é"),
    (
        6,
        "ÄÖ\xa0straße 漢字 😀 a\x00b \u2003 x\x85y\n\nsame line\nsame line\n \n \n",
        None,
        None,
    ),
    (7, prose(7), "en", "a"),
    (7, prose(7), "en", "a"),
    (7, prose(70, 90), "en", "a"),
    (-8, prose(7).upper(), "en", "😀"),
    (None, prose(9), "en", "\uffff"),
    (None, prose(9), "en", "\uffff"),
    (10, prose(10, 70_000), "de", ""),
    (2**62, "a b a b a b c", "de", "a"),
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return create_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENT_SCHEMA,
    )


def create_documents_from_texts(spark, texts):
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in [*CLASHING_NAMES, "a.b"]})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
