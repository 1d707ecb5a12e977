"""64-bit hashes of words and sliding windows, deterministic across processes."""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# One odd multiplier per doubling step. Setting both low bits keeps regular token patterns from cancelling out.
_MULTIPLIERS = [np.uint64(xxh3_64_intdigest(bytes([level])) | 3) for level in range(33)]
_HALF_WORD_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def doubling_steps(length: int) -> Iterator[int]:
    """Yield offsets that grow a window from one token to ``length``, each by merging it with the window at that offset."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` tokens along the first axis, in O(log length) passes."""
    hashes = tokens.astype(np.uint64)
    for multiplier, step in zip(_MULTIPLIERS, doubling_steps(length)):
        shifted = hashes[step:]
        hashes = hashes[:-step] * multiplier
        hashes += shifted
    hashes ^= hashes >> _HALF_WORD_BITS
    hashes *= _MULTIPLIERS[-1]
    return hashes
