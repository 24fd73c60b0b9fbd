import itertools
import random

from tests.naive import terms as naive
from tests.support import apply_column_functions
from topicmill.functions.stemming import STEP_2, STEP_3, STEP_4, stem
from topicmill.functions.words import normalise, remove_stop_words, words


def test_normalise_removes_numbers_and_following_whitespace(spark):
    texts = ["in 1990 the 3,000.5 cats", "abc19 Cases", "x² ٣ 1\xa0a", "ΟΔΟΣ", None]
    assert apply_column_functions(spark, normalise, texts) == [
        "in the cats",
        "abccases",
        "x² ٣ \xa0a",
        "οδος",
        None,
    ]


def test_word_boundaries(spark):
    texts = [
        "Don't, e.g. a_b well-known a/b",
        "漢字かな😀x.漢",
        "a" * 255 + " " + "b" * 256,
        "",
        None,
    ]
    expected = [
        ["don't", "e.g", "a_b", "well", "known", "a", "b"],
        [*"漢字かなx漢"],
        ["a" * 255],
        [],
        None,
    ]
    assert apply_column_functions(spark, words, texts) == expected


def test_tokeniser_matches_reference_on_random_text(spark):
    rng = random.Random(3)
    fragments = [
        *"abZ_.:'’·-, \n1é\N{COMBINING ACUTE ACCENT}Σİ漢か⺀カ😀𠀀𝒶٣",
        "x" * 127,
        "𝒶" * 127,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    assert apply_column_functions(spark, words, texts) == [
        naive.words(text) for text in texts
    ]


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    filtered_tokens = apply_column_functions(
        spark,
        lambda text: remove_stop_words(words(text), {"the"}),
        ["b the a The b", "the"],
    )
    assert filtered_tokens == [["b", "a", "b"], []]


def test_stemmer_matches_published_examples(spark):
    text = "caresses ponies agreed hopping filing happy relational triplicate adoption controll cat's is ay ays"
    stems = "caress poni agre hop file happi relat triplic adopt control cat' is ay ai"
    assert apply_column_functions(spark, stem, [text, "", None]) == [stems, "", None]


def test_stemmer_matches_reference_on_chained_suffixes_and_all_short_words(spark):
    rng = random.Random(5)
    suffixes = [
        *STEP_2,
        *STEP_3,
        *STEP_4,
        *"s ss sses ies eed ed ing y e l ll at bl iz sion tion yy ññ 𝒶𝒶".split(),
    ]
    suffixed_words = [
        "".join(
            rng.choices("aeiouyybclstwxzñ𝒶'", k=rng.randrange(6))
            + rng.choices(suffixes, k=rng.randrange(1, 4))
        )
        for _ in range(150_000)
    ]
    short_words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in itertools.product("aeysdl", repeat=length)
    ]
    texts = [
        " ".join(batch) for batch in itertools.batched(suffixed_words + short_words, 50)
    ]
    for text, stems in zip(
        texts, apply_column_functions(spark, stem, texts), strict=True
    ):
        assert dict(zip(text.split(), stems.split(" "), strict=True)) == {
            w: naive.stem(w) for w in text.split()
        }
