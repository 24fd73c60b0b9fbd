"""Reference implementations of tokenisation, Porter stemming and term counting."""

from collections import Counter
from functools import cache

import regex

from tests.naive.wikitext import plain_text

STEP_2 = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize bli:ble alli:al entli:ent eli:e ousli:ous ization:ize "
    "ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble logi:log"
)
STEP_3 = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
STEP_4 = "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: ive: ize:"


def shape(word):
    cv_pattern = ""
    for char in word:
        cv_pattern += (
            "v"
            if char in "aeiou" or (char == "y" and cv_pattern.endswith("c"))
            else "c"
        )
    return cv_pattern


def measure(word):
    return shape(word).count("vc")


def is_short_word(word):
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_step(word, rules, condition):
    matching_rules = [
        rule.split(":") for rule in rules.split() if word.endswith(rule.split(":")[0])
    ]
    if not matching_rules:
        return word
    suffix, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    base = word.removesuffix(suffix)
    return base + replacement if condition(base, suffix) else word


def strip_participle(word):
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    base = apply_step(word, "ed: ing:", lambda base, _: "v" in shape(base))
    if base == word:
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and shape(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if is_short_word(base) else base


@cache
def stem(word):
    if len(word) <= 2:
        return word
    word = strip_participle(apply_step(word, "sses:ss ies:i ss:ss s:", lambda *_: True))
    word = apply_step(word, "y:i", lambda base, _: "v" in shape(base))
    word = apply_step(word, STEP_2, lambda base, _: measure(base) > 0)
    word = apply_step(word, STEP_3, lambda base, _: measure(base) > 0)
    word = apply_step(
        word,
        STEP_4,
        lambda base, suffix: measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = apply_step(
        word, "e:", lambda base, _: measure(base) > 0 and not is_short_word(base)
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def strip_numbers(text):
    stripped, count = regex.subn(r"[0-9]+([.,][0-9]+)*[ \t\n\x0b\f\r]*", "", text)
    return stripped.lower(), count


def words(text):
    segmented = regex.sub(
        r"([\p{Script=Han}\p{Script=Hiragana}])", r" \1 ", strip_numbers(text)[0]
    )
    tokens = regex.findall(
        r"[\p{L}\p{M}\p{Nd}_]+(?:[.:'’‘·‧․][\p{L}\p{M}\p{Nd}_]+)*", segmented
    )
    return [token for token in tokens if len(token) <= 255]


def stems(text):
    return [stem(word) for word in words(text)]


def terms(text, stop_words):
    return [term for term in stems(text) if term not in stop_words]


def clean(wikitext, glyphs):
    """Return a page's space-separated stems, or None for null text or a redirect."""
    text = None if wikitext is None else " ".join(stems(plain_text(wikitext, glyphs)))
    return None if text is None or "wtredirect" in text else text


def page_terms(wikitext, glyphs, stop_words):
    return [
        term
        for term in (clean(wikitext, glyphs) or "").split(" ")
        if term and term not in stop_words
    ]


def frequencies(documents):
    """Return (term, count, document frequency) rows, sorted by descending count and then by term."""
    documents = list(documents)
    term_counts = Counter(term for document in documents for term in document)
    doc_freqs = Counter(term for document in documents for term in set(document))
    return sorted(
        ((term, n, doc_freqs[term]) for term, n in term_counts.items()),
        key=lambda row: (-row[1], row[0]),
    )


def vocabulary(documents, size=20_000):
    return [
        (term_id, *row) for term_id, row in enumerate(frequencies(documents)[:size])
    ]


def term_ids(documents, size=20_000):
    return {term: term_id for term_id, term, *_ in vocabulary(documents, size)}


def vectorise_document(document, term_to_id):
    counts = sorted(
        Counter(term_to_id[term] for term in document if term in term_to_id).items()
    )
    return [term_id for term_id, _ in counts], [count for _, count in counts]
