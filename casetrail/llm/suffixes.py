"""Suffix arrays of byte strings, in array operations.

Suffixes are sorted by eight bytes at a time, and only those that still agree are
sorted on. So the time depends on how far the order is needed, not only on the
length of the text.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, starts: np.ndarray | None = None, depth: int | None = None) -> np.ndarray:
    """The starts of the suffixes of ``data`` in order.

    Only the suffixes at ``starts`` are sorted, if given, and only by their first
    ``depth`` bytes. A suffix that ends before is compared as if zeros followed.
    """
    depth = len(data) if depth is None else depth
    order = np.arange(len(data)) if starts is None else starts.copy()
    words = np.ndarray((len(data) + 1,), ">u8", np.concatenate((data.astype(np.uint8), np.zeros(8, np.uint8))), strides=(1,))
    differs = np.zeros(len(order) + 1, bool)  # from the suffix before
    differs[[0, -1]] = True
    for done in range(0, depth, 8):
        tied = np.flatnonzero(~differs[1:] | ~differs[:-1])
        if not len(tied):
            break
        own = order[tied]
        key = words[np.minimum(own + done, len(data))].astype(np.uint64) >> np.uint64(8 * max(0, done + 8 - depth))
        by = np.lexsort((key, np.cumsum(differs[tied]))) if done else np.argsort(key)
        order[tied], key = own[by], key[by]
        differs[tied[1:]] |= key[1:] != key[:-1]
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order`` the bytes it has in common with the one before it, up to ``most``.

    Each suffix must have ``most`` bytes. The values are found suffix by suffix
    in the permuted order of ``order``, eight bytes at a time.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    common = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    for done in range(0, most, 8):
        differ = words[order[active] + done] ^ words[order[active - 1] + done]
        lowest = differ & (~differ + np.uint64(1))
        common[active] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        active = active[differ == 0]
    return np.minimum(common, most)
