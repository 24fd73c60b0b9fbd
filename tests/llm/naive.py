"""Simple, unoptimised reference implementations of the operators."""

import os
import re
import struct
from collections import Counter
from functools import cache
from itertools import combinations

import xxhash
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def targets(sizes, weights, budget, max_epochs):
    """Allocate the budget to sources by weight, redistributing the excess until none exceeds its epoch cap."""
    capped = {}
    while uncapped_weight := sum(
        weights[source] for source in sizes if source not in capped
    ):
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return shares | capped
        capped |= over_cap
    return dict.fromkeys(sizes, 0.0) | capped


def fingerprint(text, shingle_words=3):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_words + 1)) if tokens else []
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def hamming_groups(hashes, max_distance):
    """Cluster hashes by all-pairs Hamming distance and map each ID to the smallest ID in its connected component."""
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]
    return components(hashes, edges)


def text_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def pieces(text, capacity):
    """Tokenise a document and yield (chunk index, start, length, packed token IDs) for each chunk."""
    ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]
    ends = sorted(range(len(ids), 0, -capacity))
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield chunk_index, start, end - start, struct.pack(
            f"<{end - start}I", *ids[start:end]
        )
