"""Fingerprints of documents that tell how much of one is in another, however unequal they are.

A text's shingles are its runs of ``SPAN`` bytes, in lower case and without
punctuation. Each has a 64-bit hash, and the fingerprint keeps every hash below a
fixed share of their range. Whether a shingle is kept doesn't depend on the text
around it. So the share of one fingerprint that another holds estimates the share
of the text, and the fingerprint of a collection is the union of those of its
documents. A text none of whose hashes is that low keeps its lowest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adtide.llm.ngrams import FOLD, mixed, packed_grams

SPAN = 16
#: One hash in this many is kept.
SCALE = 16
KEPT_BELOW = np.uint64((1 << 64) // SCALE)
#: Texts hashed at a time, in bytes. Longer ones are hashed in parts of this size.
PART = 1 << 20


def _low_hashes(line: bytes) -> np.ndarray:
    """The hashes that a run of text keeps, each once; its lowest one if all are high."""
    eights = packed_grams(np.frombuffer(line, np.uint8), SPAN // 2)
    hashes = mixed(mixed(eights[: -SPAN // 2]) + eights[SPAN // 2 :])
    hashes ^= hashes >> np.uint64(29)
    low = hashes[hashes < KEPT_BELOW]
    return np.unique(low) if len(low) else hashes.min(keepdims=True)


def text_hashes(text: str | None) -> np.ndarray:
    """The fingerprint of one text, as ascending numbers. Short texts are filled up to one shingle."""
    line = b" ".join((text or "").encode("utf-8", "replace").translate(FOLD).split()).ljust(SPAN, b"\x01")
    parts = [_low_hashes(line[at : at + PART + SPAN - 1]) for at in range(0, len(line) - SPAN + 1, PART)]
    return merged_hashes(parts)


def merged_hashes(parts: list[np.ndarray]) -> np.ndarray:
    every = np.unique(np.concatenate(parts))
    return every[every < KEPT_BELOW] if every[0] < KEPT_BELOW else every[:1]


@F.arrow_udf(ArrayType(LongType()))
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text. Null and empty texts, and those without letters or digits, share one."""
    return pa.array([text_hashes(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def merged(first: Column, second: Column) -> Column:
    """The fingerprint of two texts or collections taken together."""
    every = F.array_union(first, second)
    # Numbers are compared as signed here: hashes that are kept for being low are those from 0 up to the limit.
    low = F.filter(every, lambda x: (x >= 0) & (x < int(KEPT_BELOW)))
    lowest = F.coalesce(F.array_min(F.filter(every, lambda x: x >= 0)), F.array_min(every))
    return F.when(F.size(low) > 0, low).otherwise(F.array(lowest))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s different shingles that ``whole`` has too, from 0 to 1."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)
