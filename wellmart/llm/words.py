"""Words of whole texts as bytes, and stable 64-bit hashes of them."""

from __future__ import annotations

import numpy as np
import xxhash


def lower_words(text: str | None) -> list[bytes]:
    """Words between white space (space, U+0009 to U+000D), with A to Z in lower case.

    On bytes, ``lower`` and ``split`` touch these ASCII characters only.
    """
    return (text or "").encode().lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    """A stable 64-bit hash of every word, in the text's order."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lower_words(text))), np.uint64)
