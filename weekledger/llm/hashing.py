"""Rolling hashes and sliding-window minimizers."""

from typing import NamedTuple

import numpy as np

from weekledger.llm.batches import run_start_mask

# Two odd multipliers. The base is odd so that it has an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_powers_cache: dict[int, np.ndarray] = {}

_WINDOWS_PER_BLOCK = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)
MAX_WINDOW = 2**16


class Minima(NamedTuple):
    """Minimizers (n-grams with the minimum hash in some window), ordered by position."""

    first_windows: np.ndarray
    """Start of the first window that selects each minimizer. It applies until the next entry."""
    positions: np.ndarray
    hashes: np.ndarray


def rolling_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every n-gram, mixed so its bits are uniformly distributed.

    The computation is vectorized over all positions as the difference of two prefix sums.
    """
    num_symbols = len(symbols)
    prefix_sums = np.zeros(num_symbols + 1, np.uint64)
    (_get_powers(_BASE, num_symbols) * symbols).cumsum(out=prefix_sums[1:])
    hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    hashes *= _get_powers(_INVERSE_BASE, len(hashes))
    hashes += np.uint64(ngram_size)
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    return hashes


def _get_powers(base: int, count: int) -> np.ndarray:
    if len(_powers_cache.get(base, ())) <= count:
        _powers_cache[base] = np.full(count + 1, base, np.uint64).cumprod()
    return _powers_cache[base][:count]


def window_minima(symbols: np.ndarray, ngram_size: int, window_size: int) -> Minima:
    """Select the minimum hash of every `window_size` consecutive n-grams, rightmost on ties.

    Hashes are compared by their high 47 bits; the low bits temporarily encode the position. Long
    input is processed in blocks. Input shorter than one window has no minima.
    """
    span = ngram_size + window_size - 1
    blocks = [
        _block_minima(
            symbols[offset : offset + _WINDOWS_PER_BLOCK + span - 1],
            offset,
            ngram_size,
            window_size,
        )
        for offset in range(0, len(symbols) - span + 1, _WINDOWS_PER_BLOCK)
    ]
    if len(blocks) == 1:
        return blocks[0]
    combined = np.concatenate([np.empty((3, 0), np.int64), *blocks], axis=1)
    return Minima(*combined[:, run_start_mask(combined[1])])


def _block_minima(
    symbols: np.ndarray, offset: int, ngram_size: int, window_size: int
) -> Minima:
    hashes = rolling_hashes(symbols, ngram_size)
    packed_minima = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        covered += step
    (first_windows,) = run_start_mask(packed_minima).nonzero()
    positions = (~packed_minima[first_windows] & _POSITION_MASK).view(np.int64)
    return Minima(
        first_windows + offset, positions + offset, hashes[positions].view(np.int64)
    )
