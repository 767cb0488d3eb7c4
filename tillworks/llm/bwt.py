"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

Each byte is encoded as its value plus one, and each string is terminated by the symbol 0.
Terminators compare as distinct, in string order, so that no match crosses a string boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillworks.llm.text import is_run_start

_SYMBOL_BITS = 9
_ROW_BITS = 21
MAX_SHARD_SYMBOLS = 1 << _ROW_BITS


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and offset of each sorted suffix."""

    transform: np.ndarray
    suffixes: np.ndarray


class MergedSuffixes(NamedTuple):
    """The suffixes of several shards in merged sort order.

    `rows` indexes the concatenated rows of the shards. `common` is a lower bound on each suffix's
    longest common prefix (LCP) with the previous one: the full depth if they match that far,
    otherwise the last refinement depth at which they were still equal.
    """

    rows: np.ndarray
    common: np.ndarray


def encode_symbols(strings: Sequence[bytes]) -> np.ndarray:
    symbols = np.frombuffer(b" ".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = 0
    return symbols


def transform(symbols: np.ndarray) -> Shard:
    """Build a shard's BWT and suffix array by prefix doubling, re-sorting only ties each round."""
    n_symbols, depth = len(symbols), 4
    if n_symbols > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols.")
    padded = np.concatenate((symbols, np.zeros(depth, np.uint16)))
    keys = np.zeros(n_symbols, np.int64)
    unterminated = np.ones(n_symbols, bool)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + n_symbols] * unterminated
        unterminated &= padded[offset : offset + n_symbols] > 0

    suffixes = np.empty(n_symbols, np.int64)
    ranks = np.empty(n_symbols, np.int64)
    tied = rows = np.arange(n_symbols)
    while len(tied):
        packed = np.sort(keys << _ROW_BITS | tied)
        suffixes[rows] = tied = packed & (MAX_SHARD_SYMBOLS - 1)
        is_block_start = is_run_start(packed >> _ROW_BITS) | ~unterminated[tied]
        ranks[tied] = np.maximum.accumulate(rows * is_block_start)
        still_tied = np.flatnonzero(
            ~(is_block_start & np.append(is_block_start[1:], True))
        )
        tied, rows = tied[still_tied], rows[still_tied]
        keys = ranks[tied] << _ROW_BITS | ranks[tied + depth]
        depth *= 2
    return Shard(symbols[suffixes - 1], suffixes)


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Interleave the rows of `transforms` so suffixes are sorted by their first `depth` symbols.

    Only the BWTs are read. Rows are initially grouped into blocks by their first symbol. Each round
    splits every block by the block of the suffix that follows the sorted prefix, which doubles the
    prefix length. Rows within a shard never change order, so a round only merges a few sorted runs
    instead of doing a full sort.
    """
    first_columns, successors, offset = [], [], 0
    for last_column in transforms:
        next_row = np.argsort(last_column, kind="stable")
        first_columns.append(last_column[next_row])
        successors.append(next_row + offset)
        offset += len(next_row)
    first_column = np.concatenate(first_columns).astype(np.int64)
    next_row = np.concatenate(successors)
    terminators = np.flatnonzero(first_column == 0)
    next_row[terminators] = terminators

    keys = first_column
    jump = next_row
    prefix_len = 1
    ends_in_symbol = True
    blocks = np.empty(offset, np.int64)
    lcp = np.zeros(offset, np.int32)
    # The bits of `depth` determine which doubling rounds extend the prefix by one extra symbol.
    depth_bits = list(map(int, f"{depth:b}"[1:]))
    while True:
        rows = np.argsort(keys, kind="stable")
        sorted_keys = keys[rows]
        is_block_start = is_run_start(sorted_keys)
        if ends_in_symbol:
            is_block_start |= sorted_keys & ((1 << _SYMBOL_BITS) - 1) == 0
        lcp = np.maximum(lcp, ~is_block_start * np.int32(prefix_len))
        if not depth_bits:
            return MergedSuffixes(rows, lcp)
        blocks[rows] = np.cumsum(is_block_start)
        keys = blocks << offset.bit_length() | blocks[jump]
        jump = jump[jump]
        prefix_len = 2 * prefix_len
        if ends_in_symbol := depth_bits.pop(0):
            keys = keys << _SYMBOL_BITS | first_column[jump]
            jump = next_row[jump]
            prefix_len = prefix_len + 1
