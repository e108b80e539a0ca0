"""Fast similarity sketches: a set's coordinates filled by rounds of hashed bin placement.

In each round every element falls into one hashed bin with a hashed value, and a bin keeps the
smallest (round, value) it has seen.  Rounds go on until no bin is empty; after as many rounds as
there are bins, every element is placed into one given bin per round, so twice that many rounds
always suffice.  A large set fills nearly all bins in its first round, so a sketch costs about one
hash per element, not one per element and coordinate, and the share of equal coordinates of two
sketches still estimates the Jaccard similarity of the sets with the concentration of
independent hashes (Dahlgaard, Knudsen and Thorup, 2017).
"""

from __future__ import annotations

import numpy as np

from .text_arrays import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def fast_sketches(sets: np.ndarray, elements: np.ndarray, n_sets: int, bins: int) -> np.ndarray:
    """An (n_sets, bins) array of sketches; ``sets`` holds the set number of each element, ascending.

    ``bins`` is a power of two, 128 at most.  Rows of empty sets hold the largest value throughout.
    """
    bits = bins.bit_length() - 1
    out = np.full(n_sets * bins, _EMPTY, np.uint64)
    value_mask = np.uint64((1 << 56) - 1)
    open_sets, open_elements = sets, elements
    for step in range(2 * bins):
        if not len(open_sets):
            break
        z = mix(open_elements, 1000 + step)
        if step < bins:
            place = (z >> np.uint64(64 - bits)).astype(np.int64)
        else:
            place = np.full(len(z), step - bins)
        np.minimum.at(out, open_sets * bins + place, (z & value_mask) | (np.uint64(step) << np.uint64(56)))
        unfilled = (out.reshape(n_sets, bins) == _EMPTY).any(axis=1)
        keep = unfilled[open_sets]
        open_sets, open_elements = open_sets[keep], open_elements[keep]
    return out.reshape(n_sets, bins)


def band_hashes(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A hash per band of ``rows`` coordinates; equal only if all of them are equal."""
    n, bins = sketches.shape
    bands = bins // rows
    total = np.zeros((n, bands), np.uint64)
    for r in range(rows):
        total += mix(np.ascontiguousarray(sketches[:, r:bands * rows:rows]), r + 7)
    return mix(total + np.arange(bands, dtype=np.uint64)[None, :], 5)
