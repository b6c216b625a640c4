"""Drawing the documents that are most like a target text collection, by importance weights.

Every word falls into one of ``BUCKETS`` buckets. A bucket's gain is the log
ratio of its share in the target and its share in the documents, in thousandths.
A document's weight is the mean gain of its words, and a draw without
replacement takes the highest sums of weight and Gumbel noise.

The sum of gains is bit-sliced. Bit ``j`` of all bucket counts of a document
makes one plane of bits, and bit ``k`` of all gains another. The number of bits
set in both, times ``2 ** (j + k)``, is their part of the sum; the highest plane
of the gains holds their signs and counts negative. Sums are whole numbers, so
they are exact whatever the order.
"""

from __future__ import annotations

import binascii
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.ngrams import FOLD
from adtide.llm.work import stored

BUCKETS = 10_000
#: Gains and noise are whole thousandths.
UNIT = 1000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
#: Documents whose counts are held at a time; each takes 40 kB.
GROUP = 256


class _Buckets(dict):
    """The bucket of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        bucket = self[word] = binascii.crc32(word) % BUCKETS
        return bucket


def word_buckets(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of letters and digits in lower case, text after text, and each text's number of words."""
    buckets, found, sizes = _Buckets(), [], []
    for text in texts:
        words = (text or b"").translate(FOLD).split()
        found.append(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)))
        sizes.append(len(words))
    return np.concatenate(found) if found else np.empty(0, np.int64), np.array(sizes, np.int64)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            totals += np.bincount(word_buckets(batch.column(0).slice(at, GROUP).to_pylist())[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "words"])


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    found = texts.select(F.col("text").cast("binary")).mapInArrow(_totals, "bucket bigint, words bigint")
    totals = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("words").alias("words")).collect():
        totals[row.bucket] = row.words
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from its counts in the documents and in the target."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((int(t) + 1) * all_source / ((int(s) + 1) * all_target) for s, t in zip(source, target, strict=True))
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def bit_planes(numbers: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bits of each number: one row of packed bits for each, over the last axis."""
    width = -numbers.shape[-1] % 64
    padded = np.pad(numbers, [(0, 0)] * (numbers.ndim - 1) + [(0, width)])
    return np.stack([np.packbits(padded >> bit & 1, axis=-1).view(np.uint64) for bit in range(count)])


def weighted_sums(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """Sum of counts times gains for every row of ``counts``; the last plane of the gains is their sign."""
    sums = np.zeros(len(counts), np.int64)
    for low, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length()) if counts.any() else ()):
        for high, gain in enumerate(gain_planes):
            part = np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (low + high)
            sums += -part if high == len(gain_planes) - 1 else part
    return sums


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features`` (words), ``weight``, ``score`` and ``rank`` of every document.

    Both tables need ``text``, ``docs`` also ``doc_id``; other columns are
    ignored. ``percent`` of the documents with ``MIN_WORDS`` or more are drawn,
    rounded down. They are ranked from 1 by score, ties by ``doc_id``; the
    others' rank is null. Null and empty texts have no words and weight 0. The
    same seed gives the same draw. Repeated rows are drawn one by one, and a
    missing ``doc_id`` counts as empty text in the noise and comes last among
    ties. An empty target makes rare words count more; empty ``docs`` give an
    empty result.
    """
    gained = gains(bucket_totals(docs), bucket_totals(target))
    planes = bit_planes(gained, int(np.abs(gained).max()).bit_length() + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                rows = batch.slice(at, GROUP)
                buckets, sizes = word_buckets(rows.column(1).to_pylist())
                cells = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes) + buckets
                counts = np.bincount(cells, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
                weights = weighted_sums(counts, planes) // np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes), pa.array(weights)], ["doc_id", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    weighed = texts.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(-UNIT * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "weighed")

    drawn = scored.where(F.col("n_features") >= MIN_WORDS).count() * percent // 100
    return _ranked(scored, drawn)


def _ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """Number the rows in order of score over sorted ranges; each range starts where the ones before it end."""
    order = [F.col("n_features") < MIN_WORDS, F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    place = F.monotonically_increasing_id()
    ranges = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    ranges = stored(ranges.withColumn("range", F.shiftright("place", 33)), "ranges")
    start, starts = 0, []
    for row in ranges.groupBy("range").count().orderBy("range").collect():
        starts.append((row["range"], start))
        start += row["count"]
    offsets = ranges.sparkSession.createDataFrame(starts, "range bigint, start bigint")
    number = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    rank = F.when((F.col("n_features") >= MIN_WORDS) & (number <= drawn), number)
    return ranges.join(F.broadcast(offsets), "range").select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
