"""Sliding-window SimHash fingerprints and exact search by Hamming distance."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from barolake.llm.arrays import expand_ranges, offsets_of, run_offsets

# Bit-sliced counters for the 64 bit positions of every window: bit b of plane p is binary digit p
# of the count for bit b. This lets one bitwise operation update all 64 counters.
BitPlanes = list[np.ndarray]

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16)
# A lookup returns one flag byte per fingerprint block; this mask selects bit b for block b.
_BLOCK_FLAG_MASK = np.array(
    [1 << block for block in range(_NUM_BLOCKS)], np.uint8
).view(np.uint32)[0]


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window over ``hashes``, one array per size that fits.

    A bit is set if it is set in more than half of the window's hashes. ``sizes`` must be ascending
    because each size builds on the previous size's counts.
    """
    counts, prev_size = [], 0
    for size in sizes:
        if size > len(hashes):
            return
        delta_counts = _bit_counts(hashes[prev_size:], size - prev_size)
        counts = _add_bit_planes(counts, delta_counts, size)
        prev_size = size
        yield _exceeds(counts, size // 2)


def fingerprint(hashes: np.ndarray, weights: np.ndarray | None = None) -> np.uint64:
    """Compute the SimHash of one or more hashes. ``weights`` defaults to uniform weights."""
    weights = np.ones(len(hashes)) if weights is None else weights
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = np.where(bits, weights[:, None], -weights[:, None])
    return np.packbits(votes.sum(axis=0) > 0).view(np.uint64)[0]


def _bit_counts(hashes: np.ndarray, size: int) -> BitPlanes:
    if size == 1:
        return [hashes]
    half_counts = _bit_counts(hashes, size // 2)
    counts = _add_bit_planes(
        [plane.copy() for plane in half_counts],
        [plane[size // 2 :] for plane in half_counts],
        size,
    )
    return _add_bit_planes(counts, [hashes[size - 1 :]], size) if size % 2 else counts


def _add_bit_planes(total: BitPlanes, addend: BitPlanes, max_count: int) -> BitPlanes:
    """Add two sets of bit-sliced counters, truncated to the number of windows in ``addend``.

    Overwrites ``total``. No sum may exceed ``max_count``.
    """
    n_windows = len(addend[0])
    total = [plane[:n_windows] for plane in total]
    total += [
        np.zeros(n_windows, np.uint64)
        for _ in range(max_count.bit_length() - len(total))
    ]
    carry = total[0] & addend[0]
    next_carry = np.empty(n_windows, np.uint64)
    total[0] ^= addend[0]
    for digit, plane in enumerate(total[1:], start=1):
        np.bitwise_and(plane, carry, out=next_carry)
        plane ^= carry
        if digit < len(addend):
            next_carry |= plane & addend[digit]
            plane ^= addend[digit]
        carry, next_carry = next_carry, carry
    return total


def _exceeds(counts: BitPlanes, threshold: int) -> np.ndarray:
    # Skip the digits below the threshold's lowest zero bit; they cannot make a count exceed it.
    lowest_zero_bit = (~threshold & (threshold + 1)).bit_length() - 1
    exceeds_mask = counts[lowest_zero_bit].copy()
    for digit, plane in enumerate(
        counts[lowest_zero_bit + 1 :], start=lowest_zero_bit + 1
    ):
        (np.bitwise_and if threshold >> digit & 1 else np.bitwise_or)(
            exceeds_mask, plane, out=exceeds_mask
        )
    return exceeds_mask


class HammingIndex:
    """Finds every window within ``radius`` bits of a stored fingerprint of the same window size.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Each fingerprint is split into four
    16-bit blocks, whose distance thresholds sum to ``radius + 1``. Two fingerprints within the
    radius differ by less than the threshold in at least one block, so indexing each block under
    all values that close guarantees no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int):
        unique_sizes, size_classes = np.unique(sizes, return_inverse=True)
        self.sizes = unique_sizes.tolist()
        self._fingerprints = fingerprints
        self._radius = radius
        self._listed = np.zeros((len(unique_sizes), len(_BLOCK_VALUES)), np.uint8)
        keys = []
        for block, values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
        ):
            block_threshold = (radius + _NUM_BLOCKS - block) // _NUM_BLOCKS
            neighbours = (
                values[:, None]
                ^ _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) < block_threshold]
            )
            self._listed[size_classes[:, None], neighbours] |= 1 << block
            keys.append(_bucket_key(size_classes[:, None], block, neighbours))
        keys = np.hstack(keys)
        order = np.argsort(keys, axis=None)
        self._entries = (order // keys.shape[1]).astype(np.int32)
        self._offsets = run_offsets(keys.ravel()[order]).astype(np.int32)
        self._keys = _RankBitmap(keys.ravel()[order[self._offsets[:-1]]])

    def search(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (start, fingerprint index, distance) for every matching window of ``hashes``."""
        return self._close(window_fingerprints(hashes, self.sizes))

    def search_whole(
        self, sequences: Sequence[np.ndarray]
    ) -> set[tuple[int, int, int]]:
        """Match each whole hash sequence against stored fingerprints of larger window sizes.

        Returns (sequence index, fingerprint index, distance) for every match.
        """
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        queries = np.array([fingerprint(sequences[i]) for i in order], np.uint64)
        n_shorter_by_size = np.searchsorted(
            [len(sequences[i]) for i in order], self.sizes
        )
        matches = self._close(queries[:count] for count in n_shorter_by_size)
        return {
            (order[position], stored_index, distance)
            for position, stored_index, distance in matches
        }

    def _close(
        self, queries_by_size: Iterable[np.ndarray]
    ) -> set[tuple[int, int, int]]:
        hits = []
        for flag_table, queries in zip(self._listed, queries_by_size, strict=False):
            flags = (
                flag_table.take(queries.view(np.uint16), mode="wrap").view(np.uint32)
                & _BLOCK_FLAG_MASK
            )
            starts = (flags != 0).nonzero()[0]
            hits.append((starts, queries[starts], flags[starts]))
        if not hits:
            return set()
        size_classes = np.repeat(
            np.arange(len(hits)), [len(starts) for starts, _, _ in hits]
        )
        starts, queries, flags = map(np.concatenate, zip(*hits, strict=True))
        hit_blocks = (flags.view(np.uint8) != 0).nonzero()[0]
        windows = hit_blocks // _NUM_BLOCKS
        keys = _bucket_key(
            size_classes[windows],
            hit_blocks - windows * _NUM_BLOCKS,
            queries.view(np.uint16)[hit_blocks],
        )
        starts, queries, buckets = (
            starts[windows],
            queries[windows],
            self._keys.ranks(keys),
        )
        hit_indices, entry_indices = expand_ranges(
            self._offsets[buckets], self._offsets[buckets + 1]
        )
        stored_indices = self._entries[entry_indices]
        distances = np.bitwise_count(
            queries[hit_indices] ^ self._fingerprints[stored_indices]
        )
        is_match = distances <= self._radius
        matches = np.column_stack(
            [
                starts[hit_indices[is_match]],
                stored_indices[is_match],
                distances[is_match],
            ]
        )
        return set(map(tuple, matches.tolist()))


class _RankBitmap:
    """A bitmap of small integers that answers rank queries by popcount instead of searching."""

    def __init__(self, members: np.ndarray):
        self._words = np.zeros(members.max(initial=0) // 64 + 1, np.uint64)
        np.bitwise_or.at(self._words, members >> 6, self._bits(members))
        self._earlier = offsets_of(np.bitwise_count(self._words))

    def ranks(self, members: np.ndarray) -> np.ndarray:
        """Return each given member's rank: the number of smaller members in the bitmap."""
        word_indices = members >> 6
        lower_bits_mask = self._bits(members) - 1
        return self._earlier[word_indices] + np.bitwise_count(
            self._words[word_indices] & lower_bits_mask
        )

    @staticmethod
    def _bits(members: np.ndarray) -> np.ndarray:
        return 1 << (members & 63).astype(np.uint64)


def _bucket_key(size_class, block, value) -> np.ndarray:
    return (size_class * _NUM_BLOCKS + block) << 16 | value
