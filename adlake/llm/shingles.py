"""Sets of word shingles, which near-duplicate detection compares, and exact links between them."""

from __future__ import annotations

import numpy as np

from adlake.llm.words import distinct, windows, words

#: Words per shingle.
WIDTH = 4


def shingle_set(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct fingerprints of all ``width``-word shingles of a whole text in UTF-8.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes = words(text)[2]
    return distinct(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty set the index of the first set reachable over links.

    Two sets are linked if ``100 * intersection >= percent * union``. One pass over all remaining
    elements gives the intersections of a set with every set not reached yet, so a group whose
    members are alike costs little more than reading it, and no pairs are ever listed.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(elements), np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group = np.full(len(sets), -1)
    rest = np.arange(len(sets))
    rest_codes = codes
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            one = queue.pop()
            gone = group[rest] >= 0
            if gone.mean() > 0.25:
                rest_codes = rest_codes[np.repeat(~gone, sizes[rest])]
                rest = rest[~gone]
            if not len(rest):
                break
            own = codes[bounds[one] : bounds[one + 1]]
            marked[own] = 1
            both = np.add.reduceat(marked[rest_codes], np.cumsum(sizes[rest]) - sizes[rest])
            marked[own] = 0
            union = sizes[one] + sizes[rest] - both
            near = rest[(100 * both >= percent * union) & (group[rest] < 0)]
            group[near] = first
            queue.extend(near.tolist())
    return group
