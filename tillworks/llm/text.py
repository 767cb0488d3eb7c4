"""Vectorized text tokenization and hashing for tasks that process Arrow batches."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Sized so that a block's working arrays fit in the CPU cache. Longer texts are not split.
BLOCK_BYTES = 256 * 1024

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = re.compile(
    r"[\x80-\xbf\xd7\xf7\u2000-\u206f\u3000-\u303f\ufeff]"
)


def _build_folding_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Translation tables for tokenization. Both lowercase A-Z and map separators to spaces.
WHITESPACE_FOLDING = _build_folding_table(string.whitespace)
PUNCTUATION_FOLDING = _build_folding_table(string.whitespace + string.punctuation)


class WordSpans(NamedTuple):
    """The start offset, length and text index of each word in a block, in order."""

    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


class TextBlock:
    """Consecutive texts from a batch, concatenated with a space after each."""

    def __init__(
        self, texts: list[bytes], first_row: int = 0, folding: bytes | None = None
    ):
        self.rows = slice(first_row, first_row + len(texts))
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = run_start_offsets(self.lengths + 1)
        self.raw = b" ".join(texts) + b" " * 8
        normalized = self.raw.translate(folding)
        self.data = np.frombuffer(normalized, np.uint8)[:-7]
        # Sliding uint64 view of the eight bytes starting at each offset.
        self.octets = np.ndarray(len(self.data), "<u8", normalized, strides=(1,))

    def __len__(self) -> int:
        return len(self.lengths)

    def words(self) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return WordSpans(
            starts, ends - starts, np.repeat(np.arange(len(self)), word_counts)
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
        n_chunks = (lengths + 7) >> 3
        first_chunks = run_start_offsets(n_chunks)
        offsets = positions_within_runs(n_chunks) << 3
        chunks = self.octets[np.repeat(starts, n_chunks) + offsets]
        chunks[first_chunks + n_chunks - 1] &= _LOW_BYTE_MASKS[
            lengths - 8 * (n_chunks - 1)
        ]
        chunks += offsets.view(np.uint64) * ODD_MULTIPLIER
        return np.add.reduceat(mix64(chunks), first_chunks) + lengths.astype(np.uint64)


def iter_blocks(
    texts: Iterable[bytes], folding: bytes | None = None
) -> Iterator[TextBlock]:
    """Yield `texts` in blocks of about `BLOCK_BYTES`, without splitting any text."""
    pending, pending_bytes, first_row = [], 0, 0
    for text in texts:
        pending.append(text)
        pending_bytes += len(text) + 1
        if pending_bytes >= BLOCK_BYTES:
            yield TextBlock(pending, first_row, folding)
            pending, pending_bytes, first_row = [], 0, first_row + len(pending)
    if pending:
        yield TextBlock(pending, first_row, folding)


def values(column: Iterable) -> Iterator:
    """Lazily convert the values of an Arrow column to Python objects."""
    return (scalar.as_py() for scalar in column)


def lower_case(text: bytes) -> bytes:
    """Apply Unicode lowercasing and replace typographic punctuation and whitespace with spaces."""
    if text.isascii():
        return text.lower()
    return _NON_ASCII_PUNCTUATION.sub(
        " ", text.decode(errors="replace").lower()
    ).encode()


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects every output bit."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_start_offsets(lengths), lengths)


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask
