"""An FM-index over the words of one shard (Ferragina and Manzini 2000).

All query methods are vectorized over arrays of queries.
"""

import numpy as np

from trendloom.llm.arrays import lengths_to_offsets, find_run_boundaries


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each pass sorts only suffixes that are still tied.

    All symbols must be less than `len(symbols)`, and the last symbol must be unique.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        boundaries = find_run_boundaries(keys[key_order])
        run_lengths = np.diff(boundaries)
        ranks[suffixes] = np.repeat(tied[boundaries[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_len = 2 * prefix_len
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_idx = positions >> 6
        words = self._words[word_idx]
        masks = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words & masks != 0, self._before[word_idx] + np.bitwise_count(
            words & (masks - 1)
        )


class WaveletTree:
    """A pointer-free wavelet tree (Claude and Navarro 2012) with one bit vector per level.

    Levels partition by the least significant bit first, so the leaves are sorted by symbol. A
    traversal therefore ends at the symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for level, bit_vector in enumerate(self._levels):
            bits, ranks = bit_vector.read(positions)
            if symbols is not None:
                bits = symbols >> level & 1
            positions = np.where(bits, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """A Burrows-Wheeler transform with a suffix array sampled every `sample_rate` text positions.

    Symbols must be between 1 and `len(symbols)`.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int):
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(symbols)
        is_sampled = order % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[order - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase `symbols[end - length : end]`.

        Returns two rows holding the start and end of each phrase's suffix array range. Negative
        symbols never match. The search for a phrase stops as soon as its range is empty.
        """
        ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        active, match_len = np.arange(len(ends)), 0
        while len(active):
            match_len += 1
            query_symbols = symbols[ends[active] - match_len]
            new_ranges = np.where(
                query_symbols < 0,
                0,
                self._preceding.sorted_rank(ranges[:, active], query_symbols),
            )
            ranges[:, active] = new_ranges
            active = active[
                (new_ranges[0] < new_ranges[1]) & (lengths[active] > match_len)
            ]
        return ranges

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Map suffix array indices to text positions by stepping back to a sampled suffix."""
        positions = np.empty_like(suffixes)
        active = np.arange(len(suffixes))
        steps = 0
        while len(active):
            is_sampled, sample_idx = self._sampled.read(suffixes)
            positions[active[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            suffixes = self._preceding.sorted_rank(suffixes[~is_sampled])
            active, steps = active[~is_sampled], steps + 1
        return positions
