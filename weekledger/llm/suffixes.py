"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than the period moves both into the cover. Once the
suffixes at the cover's positions are ranked, two suffixes that match for one period can be ordered
by a single rank comparison, however long their common prefix is. The suffix array is then built
one bucket at a time, with only the ranks (9 per 64 bytes) and the current bucket in memory.
"""

from collections.abc import Iterator

import numpy as np

from weekledger.llm.batches import run_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# Suffixes with a common prefix of this many bytes go to the same bucket.
BUCKET_PREFIX = 8


def _build_shift_table() -> np.ndarray:
    """Compute, for each pair of residues, the smallest shift that moves both into the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFTS = _build_shift_table()
_SLOTS = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a byte string, padded with a 0x01 sentinel followed by zeros."""

    def __init__(self, data: bytes):
        self._size = len(data)
        self._padded = data + b"\x01" + bytes(PERIOD)
        self._heads = self.substrings(PERIOD)
        self._ranks = self._rank_sample()

    def substrings(self, length: int) -> np.ndarray:
        """Return a sliding-window view of the `length` bytes starting at each position."""
        count = max(len(self._padded) - length + 1, 0)
        return np.ndarray(count, f"S{length}", self._padded, strides=1)

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**13
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for `starts` in consecutive buckets of roughly `bucket_size`."""
        prefixes = np.ndarray(self._size, ">u8", self._padded, strides=1)[
            starts
        ].astype(np.uint64)
        stride = max(bucket_size // 32, 1)
        splitters = np.sort(prefixes[::stride])[:: bucket_size // stride]
        bucket_ids = splitters.searchsorted(prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        by_bucket = starts[np.argsort(bucket_ids, kind="stable")]
        for bucket in np.split(by_bucket, np.bincount(bucket_ids).cumsum()):
            if len(bucket):
                yield self._sort(bucket)

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Argsort suffixes by their first `PERIOD` bytes and mark the start of each run of ties."""
        prefixes = self._heads[positions]
        order = np.argsort(prefixes)
        return order, run_start_mask(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank the cover's suffixes from 1 by prefix doubling. A trailing 0 marks end of input."""
        sample = (
            np.arange(0, self._size + 1, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        order, is_run_start = self._by_head(sample[sample <= self._size])
        end, step = len(order), len(DIFFERENCE_COVER)
        ranks = np.zeros(end + 1, np.int64)
        sort_positions = np.arange(1, end + 1)
        while len(order):
            ranks[order] = np.maximum.accumulate(sort_positions * is_run_start)
            tied = _is_tied(is_run_start)
            order = order[tied]
            sort_positions = sort_positions[tied]
            keys = ranks[order] << 32 | ranks[np.minimum(order + step, end)]
            key_order = np.argsort(keys)
            order = order[key_order]
            is_run_start = run_start_mask(keys[key_order])
            step = 2 * step
        return ranks

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        slots = positions // PERIOD * len(DIFFERENCE_COVER) + _SLOTS[positions % PERIOD]
        return self._ranks.take(slots, mode="clip")

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort all tied runs at once by sample rank."""
        order, is_run_start = self._by_head(starts)
        starts, sort_positions = starts[order], np.arange(len(starts))
        rng = np.random.default_rng(0)
        while (tied := _is_tied(is_run_start)).any():
            sort_positions = sort_positions[tied]
            is_run_start = is_run_start[tied]
            suffixes = starts[sort_positions]
            run_ids = is_run_start.cumsum() - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = suffixes[
                rng.integers(run_starts, np.append(run_starts[1:], len(suffixes)))
            ][run_ids]
            shifts = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            keys = 3 * run_ids + np.sign(
                self._rank(suffixes + shifts) - self._rank(pivots + shifts)
            )
            key_order = np.argsort(keys)
            starts[sort_positions], is_run_start = suffixes[key_order], run_start_mask(
                keys[key_order]
            )
        return starts


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))
