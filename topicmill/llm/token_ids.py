"""Batch tokenisation that produces the same ids as encoding each text separately, but many times faster.

A byte-level tokenizer never merges across the boundaries of its split pattern. Texts are therefore split at positions
guaranteed to be such boundaries, and only distinct, uncached fragments are encoded.
"""

import json
import string
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicmill.llm.batches import (
    build_byte_mask,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_CALL = 256

_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_OTHER_ASCII = build_byte_mask(range(128)) & ~_IS_LETTER
# Leading bytes of non-whitespace characters. Excludes C2 and E1 to E3, which can start a Unicode space in UTF-8.
_IS_NON_SPACE_START = build_byte_mask(range(0x21, 256)) & ~build_byte_mask(
    b"\xc2\xe1\xe2\xe3"
)


def _is_space_before_word(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) & np.append(_IS_NON_SPACE_START.take(data[1:]), False)


def _uses_byte_level_split(config: dict) -> bool:
    """Return whether the tokenizer applies the byte-level split pattern to unmodified text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_plain_regex = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and uses_plain_regex
        and not config.get("normalizer")
    )


class Encoder:
    """A wrapper around a ``tokenizers`` tokenizer file, with a bounded cache of encoded fragments.

    The file is read where the encoder is constructed. When the encoder is broadcast, its cache persists across tasks.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._may_cut = _uses_byte_level_split(config)
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _n_bytes_of_id(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. No special tokens are added."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)].astype(np.int64)
            // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: between texts, after runs of ASCII letters, and before the space preceding a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data):
            is_boundary[1:-1] = _IS_LETTER.take(data[:-1]) & _IS_OTHER_ASCII.take(
                data[1:]
            )
            is_boundary[:-1] |= _is_space_before_word(data)
            for token in self._added_tokens:
                for text_idx in np.flatnonzero(
                    pc.match_substring(to_binary_array(data, offsets), token)
                ):
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, using the cache where possible."""
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            # Frequent fragments tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_FRAGMENTS // 2))
        texts = fragments.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, texts), object, len(texts))
        is_miss = np.equal(encoded, None)
        data, offsets = get_bytes_and_offsets(fragments)
        is_word = (
            self._may_cut
            & _is_space_before_word(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
        )
        for mask, encode in (
            (is_miss & is_word, self._encode_together),
            (is_miss & ~is_word, self._encode_each),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _FRAGMENTS_PER_CALL):
                batch_indices = indices[start : start + _FRAGMENTS_PER_CALL]
                encoded[batch_indices] = encode(texts[batch_indices].tolist()).to_numpy(
                    zero_copy_only=False
                )
        should_cache = is_miss & (np.diff(offsets) <= _MAX_CACHED_FRAGMENT_BYTES)
        self._known.update(zip(texts[should_cache], encoded[should_cache]))
        return pa.array(encoded, pa.binary())

    def _encode_each(self, fragments: list[bytes]) -> pa.Array:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_together(self, words: list[bytes]) -> pa.Array:
        """Encode words as one concatenated text, which halves the cost. Leading spaces prevent merges across words."""
        ids = get_bytes_and_offsets(self._encode_each([b"".join(words)]))[0].view(
            ID_TYPE
        )
        id_offsets = lengths_to_offsets(self._n_bytes_of_id[ids])
        word_offsets = lengths_to_offsets(list(map(len, words)))
        if id_offsets[-1] != word_offsets[-1]:
            return self._encode_each(words)
        return to_binary_array(ids, np.searchsorted(id_offsets, word_offsets))
