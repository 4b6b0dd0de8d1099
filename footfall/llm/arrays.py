"""NumPy helpers for the work inside one task: ragged ranges and 64-bit hashes.

Hashes stand for words, shingles and sets. Two different ones coincide with a chance of 2**-64,
which is the only sense in which a result called exact here is not.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash's place in a table of `2**bits` entries."""
    places = hashes * GOLDEN_GAMMA
    places >>= 64 - bits
    return places.view(np.int64)


def sizes_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where segments of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """The segment of every element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(firsts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`range(first, first + count)` for every pair, concatenated."""
    bounds = sizes_to_offsets(counts)
    return np.repeat(firsts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment, 0 for an empty one. Sums of hashes wrap around."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed `limit` in total size by at most one element."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def hash_ranges(hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run `hashes[first:end]`, at a cost that does not depend on its length."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverses = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    totals = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix64((totals[ends] - totals[firsts]) * inverses[firsts])


def hash_shingles(
    hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of each segment, and their bounds.

    A segment shorter than `width` is one window, and an empty one has none.
    """
    sizes = ends - firsts
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = concat_ranges(firsts, counts)
    stops = starts + np.repeat(np.minimum(sizes, width), counts)
    return hash_ranges(hashes, starts, stops), sizes_to_offsets(counts)


def segment_unique(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each segment, ascending, and their bounds. Sorts `values` in place."""
    for first, end in pairwise(bounds.tolist()):
        values[first:end].sort()
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    new[bounds] = True
    return values[new[:-1]], sizes_to_offsets(segment_sums(new, bounds))


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each segment as a binary column."""
    segments = pairwise(bounds.tolist())
    return pa.array(
        [values[first:end].tobytes() for first, end in segments], pa.binary()
    )


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, kind: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column that `pack` made."""
    whole = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = whole.buffers()
    ends = np.frombuffer(offsets, np.int64)[whole.offset :][: len(whole) + 1]
    values = np.frombuffer(bytearray(data[ends[0] : ends[-1]]), kind)
    return values, (ends - ends[0]) // values.itemsize


def matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    """The rows of a two-dimensional array of hashes as a column of `array<bigint>`."""
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(bounds, values.ravel().view(np.int64))


class SortedHashIndex:
    """Sorted, distinct hashes that can be searched quickly for values that are mostly absent."""

    _SIEVE_BITS = 19

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._sieve = np.zeros(2**self._SIEVE_BITS, bool)
        self._sieve[hash_to_bucket(keys, self._SIEVE_BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the values that are keys, and the position of each among the keys."""
        likely = np.flatnonzero(self._sieve[hash_to_bucket(values, self._SIEVE_BITS)])
        places = np.searchsorted(self.keys, values[likely], "right") - 1
        found = self.keys[places] == values[likely]
        return likely[found], places[found]
