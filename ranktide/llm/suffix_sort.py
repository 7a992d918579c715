"""Blockwise suffix sorting with a difference cover.

A difference cover is a set of residues such that any two positions can be mapped into it by a
common shift smaller than the period. The suffixes at those residues, about one in seven, are ranked
first. Two suffixes that match for a full period can then be compared with two rank lookups,
regardless of their common prefix length. This lets the suffix array be generated one bucket at a
time without holding all of it in memory. See Kärkkäinen, "Fast BWT in small space by blockwise
suffix sorting" (TCS 2007).
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64

# A minimum-size difference cover modulo 64.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)

# For each pair of residues, the smallest shift that maps both into the cover.
SHIFT = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)

# Maps each residue in the cover to its index in COVER.
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def substrings(data: bytes, length: int) -> np.ndarray:
    """Return a sliding-window view of ``length`` bytes per position, zero-padded at the end."""
    return np.ndarray(len(data), f"S{length}", data + bytes(length), strides=(1,))


def suffix_buckets(
    data: bytes, starts: np.ndarray, size: int = 16_384
) -> Iterator[np.ndarray]:
    """Yield the suffix array for positions ``starts`` in consecutive buckets of about ``size``.

    Suffixes with the same two-byte prefix are in the same bucket.
    """
    prefixes = substrings(data, PERIOD)
    ranks = _rank_sampled_suffixes(prefixes)
    bucket_keys = substrings(data, 2)[starts].view(">u2").astype(np.uint16)
    order = np.argsort(bucket_keys, kind="stable")
    bucket_keys = bucket_keys[order]
    splitters = np.unique(np.searchsorted(bucket_keys, bucket_keys[::size]))
    for bucket in np.split(starts[order], splitters)[1:]:
        yield _sort_bucket(bucket, prefixes, ranks)


def _rank_sampled_suffixes(prefixes: np.ndarray) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, returning one row of ranks per period."""
    sample = np.add.outer(
        np.arange(0, len(prefixes) + 2 * PERIOD, PERIOD), COVER
    ).ravel()
    valid_positions = sample[sample < len(prefixes)]
    num_padding = len(sample) - len(valid_positions)
    prefix_ranks = np.unique(prefixes[valid_positions], return_inverse=True)[1]
    # Positions past the end rank lowest, in reverse order, so a suffix sorts before its extensions.
    ranks = np.concatenate([prefix_ranks + num_padding, np.arange(num_padding)[::-1]])
    step = len(COVER)
    while ranks.max() + 1 < len(ranks):
        pairs = ranks * len(ranks)
        pairs[:-step] += ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    return ranks.reshape(-1, len(COVER))


def _sort_bucket(
    bucket: np.ndarray, prefixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort suffixes by prefix, then break ties with a vectorised quicksort on the sampled ranks."""

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        return ranks[positions // PERIOD, _COVER_INDEX[positions % PERIOD]]

    sort_keys = prefixes[bucket]
    pending_indices = np.arange(len(bucket))
    order = bucket.copy()
    while len(pending_indices):
        perm = np.argsort(sort_keys, kind="stable")
        order[pending_indices], sort_keys = (
            order[pending_indices][perm],
            sort_keys[perm],
        )
        group_starts = np.flatnonzero(np.append(True, sort_keys[1:] != sort_keys[:-1]))
        sizes = np.diff(group_starts, append=len(sort_keys))
        is_tied = np.repeat(sizes > 1, sizes)
        pivot_indices = np.repeat(pending_indices[group_starts + sizes // 2], sizes)[
            is_tied
        ]
        pending_indices = pending_indices[is_tied]
        suffixes = order[pending_indices]
        pivots = order[pivot_indices]
        shift = SHIFT[suffixes % PERIOD, pivots % PERIOD]
        sort_keys = 3 * pivot_indices + np.sign(
            get_ranks(suffixes + shift) - get_ranks(pivots + shift)
        )
    return order
