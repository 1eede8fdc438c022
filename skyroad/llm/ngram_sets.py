"""Sets of word n-grams as sorted hashes, and one key per set."""

from __future__ import annotations

import numpy as np

from skyroad.llm.textblocks import TextBlock, mix, owners, span_hashes, sums

_STEPS = [pow(0xD6E8FEB86659FD93, j + 1, 2**64) for j in range(64)]


def ngram_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each document in order of their hashes, and the sets' bounds.

    A document with fewer than ``n`` words has its whole sequence as its only
    n-gram; one without words has an empty set.
    """
    words, bounds = block.word_hashes()
    counts = np.diff(bounds)
    owner = owners(bounds)
    whole = np.arange(len(words)) + n <= bounds[1:][owner]
    grams = words * np.uint64(_STEPS[0])
    for j in range(1, n):
        grams[:max(len(words) - j, 0)] += words[j:] * np.uint64(_STEPS[j])
    grams, owner = mix(grams[whole]), owner[whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        alone = mix(span_hashes(words, bounds[short], bounds[short + 1]) + counts[short].astype(np.uint64))
        grams, owner = np.concatenate([grams, alone]), np.concatenate([owner, short])
    order = np.argsort(grams)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1))


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    total = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mix(grams), out=total[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    return mix(total[bounds[1:]] - total[bounds[:-1]] + sizes * np.uint64(_STEPS[40]))
