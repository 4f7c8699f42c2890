"""Words and shingles of whole texts, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Bytes of UTF-8 text split and lower-case in
exactly that way, whatever the language.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes:
    """64-bit hashes of words.

    They are not kept: in texts of many languages, finding a word again takes longer than hashing it.
    """

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    With fewer words than that, the whole sequence is the only shingle. Without words
    the set is empty.
    """
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed + words[i : i + runs]) * _STEP
        mixed ^= mixed >> _HALF
    mixed *= _MIX
    mixed ^= mixed >> _HALF
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]  # several times faster than np.unique on short texts
