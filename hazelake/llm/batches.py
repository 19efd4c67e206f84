"""Arrow batching utilities that bound task memory regardless of text length or batch size."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_BYTES = 10 << 20
_WHITE_SPACE = re.compile(rb"\s")
# Possible leading bytes of a whitespace character in UTF-8.
_WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``. An oversized item gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        upper_bound = cumulative_weights[start] - weights[start] + limit
        stop = max(
            int(np.searchsorted(cumulative_weights, upper_bound, side="right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the byte size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _MAX_BATCH_BYTES
        ):
            yield batch[row_slice]
    # Python workers are reused and would otherwise retain this task's memory during later tasks.
    pa.default_memory_pool().release_unused()


def chunk_text(text: bytes, size: int = 1 << 18) -> Iterator[bytes]:
    """Yield the text in chunks of about ``size`` bytes, splitting only before whitespace."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + size)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def cut_before_spaces(texts: pa.Array, unless_before: bytes = b"") -> pa.Array:
    """Split each text into words that keep their leading space. The split is lossless and zero-copy.

    A space is not a split point if it is followed by whitespace or by a byte in ``unless_before``.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    can_start_word = ~np.isin(
        np.arange(256), list(_WHITE_SPACE_LEAD_BYTES + unless_before)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = can_start_word[data[space_indices + 1]]
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32) + text_offsets[0]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()
