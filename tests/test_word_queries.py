import re
from collections import Counter
from itertools import pairwise

from tests.naive import terms as naive
from tests.support import assert_rows_equal, grouped
from topicmill.queries import words


def word_frequencies(data):
    return naive.frequencies(naive.words(row["text"]) for row in data.articles)


def test_strip_numbers(spark, data):
    expected = [
        (
            row["doc_id"],
            *(
                (None, None)
                if row["text"] is None
                else naive.strip_numbers(row["text"])
            ),
        )
        for row in data.rows("articles")
    ]
    assert_rows_equal(words.strip_numbers(spark, data.path), expected)


def test_word_tokens(spark, data):
    expected = [
        (row["doc_id"], *indexed_token)
        for row in data.articles
        for indexed_token in enumerate(naive.words(row["text"]), 1)
    ]
    assert_rows_equal(words.word_tokens(spark, data.path), expected)


def test_stem_dictionary(spark, data):
    expected = [
        (word, naive.stem(word), occurrences)
        for word, occurrences, _ in word_frequencies(data)
    ]
    assert_rows_equal(words.stem_dictionary(spark, data.path), expected)


def test_stemmed_text(spark, data):
    expected = [
        (row["doc_id"], row["title"], " ".join(naive.stems(row["text"])))
        for row in data.articles
    ]
    assert_rows_equal(words.stemmed_text(spark, data.path), expected)


def test_stop_word_filter(spark, data):
    tokens_by_doc = {
        row["doc_id"]: re.findall(r"\S+", row["text"].lower(), re.A)
        for row in data.articles
    }
    expected = [
        (doc_id, tokens, [t for t in tokens if t not in data.stop_words])
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert_rows_equal(words.stop_word_filter(spark, data.path), expected)


def test_distinct_terms(spark, data):
    expected = [
        (row["doc_id"], list(dict.fromkeys(row["terms"])), len(row["terms"]))
        for row in data.articles
    ]
    assert_rows_equal(words.distinct_terms(spark, data.path), expected)


def test_stop_word_order_effects(spark, data):
    expected = [
        (
            word,
            naive.stem(word),
            "leaks" if word in data.stop_words else "lost",
            *counts,
        )
        for word, *counts in word_frequencies(data)
        if (word in data.stop_words) != (naive.stem(word) in data.stop_words)
    ]
    assert_rows_equal(words.stop_word_order_effects(spark, data.path), expected)


def test_stem_display_forms(spark, data):
    forms_by_term = grouped(
        (naive.stem(word), (word, occurrences))
        for word, occurrences, _ in word_frequencies(data)
    )
    expected = [
        (term, *forms[0], len(forms), sum(dict(forms).values()))
        for term, forms in forms_by_term.items()
        if term not in data.stop_words
    ]
    assert_rows_equal(words.stem_display_forms(spark, data.path), expected)


def test_term_collocations(spark, data):
    bigrams = [bigram for row in data.articles for bigram in pairwise(row["terms"])]
    first_counts = Counter(first for first, _ in bigrams)
    second_counts = Counter(second for _, second in bigrams)
    expected = [
        (a, b, n, n * len(bigrams) / (first_counts[a] * second_counts[b]))
        for (a, b), n in Counter(bigrams).items()
        if n >= 3
    ]
    assert_rows_equal(words.term_collocations(spark, data.path), expected)
