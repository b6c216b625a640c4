"""Character n-grams of texts as numbers, computed over whole arrays at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: For each byte of UTF-8 text: ASCII letters in lower case, digits and non-ASCII bytes as they are, else a blank.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9)


def characters(text: str | None) -> np.ndarray:
    """The characters of the text's words in lower case, with one blank around each word, as numbers."""
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    return np.frombuffer((b" " + b" ".join(words) + b" ").decode().encode("utf-32-le") if words else b"", np.uint32).astype(np.uint64)


def packed_grams(line: np.ndarray, n: int) -> np.ndarray:
    """Every run of ``n`` bytes, up to eight, as one unsigned number whose lowest byte is the last."""
    wide = line.astype(np.uint64)
    codes = wide[n - 1 :].copy()
    for back in range(1, n):
        codes |= wide[n - 1 - back : len(wide) - back] << np.uint64(8 * back)
    return codes


def mixed(codes: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each number whose high bits are well spread."""
    codes = (codes + np.uint64(salt)) * MIX
    return (codes ^ (codes >> np.uint64(31))) * MIX_AGAIN


def gram_slots(text: str | None, orders: Sequence[int], bits: int) -> np.ndarray:
    """The slots, out of ``2 ** bits``, of all n-grams of characters of the given lengths; with repeats."""
    line = characters(text)
    parts, codes = [], np.zeros(len(line), np.uint64)
    for n in range(1, min(max(orders), len(line)) + 1):
        codes = codes[: len(line) - n + 1] * MIX_AGAIN + line[n - 1 :]
        if n in orders:
            parts.append(mixed(codes, n) >> np.uint64(64 - bits))
    return np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)
