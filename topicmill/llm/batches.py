"""Helpers for the Arrow batches and NumPy arrays that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows in runs with at most ``max_bytes`` in a text column. A longer text is a run of its own."""
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8; null is empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end and without a copy, and the offsets between the texts."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of the values between each offset and the next, without a copy."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_byte_mask(members: Iterable[int]) -> np.ndarray:
    """A table that says of each byte whether it is among the members."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts starts, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """``offsets_of`` the runs of consecutive rows that are equal in all columns."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    edges[[0, -1]] = True
    return np.flatnonzero(edges)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The numbers in order, each once. On many integers, sorting is several times faster than ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[find_run_offsets(numbers)[:-1]]


def positions_within_groups(offsets: np.ndarray) -> np.ndarray:
    """For each row, how many rows of its part come before it."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
