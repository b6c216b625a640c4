"""Finding toxic documents with a linear classifier over character n-grams.

A feature is the presence of an n-gram, hashed to one of ``2 ** BITS`` slots. Its
value is the naive Bayes log-count ratio: how much more often toxic documents
hold it than clean ones. The ``FEATURES`` slots whose ratio stands out most
against its own sampling error go into a logistic regression. Presence instead
of counts, and no scaling by length, let one insult show in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.ngrams import gram_slots

ORDERS = (4, 5, 6)
BITS = 20
FEATURES = 2048
#: Labelled documents to learn from, at most; they are chosen by a hash of their id.
SAMPLE = 12_000
STEPS = 200
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` of the n-grams that count, the ``weights`` of their presence, and the ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from text to the probability that it is toxic."""
        weight = np.zeros(1 << BITS, np.float32)
        weight[self.slots] = self.weights

        def score(text: str | None) -> float:
            slots = gram_slots(text, ORDERS, BITS)
            present = np.unique(slots[weight[slots] != 0])
            return float(1 / (1 + np.exp(-np.clip(self.bias + weight[present].sum(), -30, 30))))

        return score


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts[toxic, np.unique(gram_slots(text.as_py(), ORDERS, BITS))] += 1
    slots = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(slots, len(slots) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], ["slot", "clean", "toxic"])


def _presence(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1)
        place[slots] = np.arange(len(slots))
        for batch in batches:
            rows = []
            for text in batch.column(0):
                row = np.zeros(len(slots), bool)
                found = place[gram_slots(text.as_py(), ORDERS, BITS)]
                row[found[found >= 0]] = True
                rows.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["present", "toxic"])

    return run


def fit_logistic(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with a light L2 penalty, by gradient steps of adaptive size.

    Only present features are given, by their ``row`` and ``column``; their value is the column's ``scale``.
    """
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    w = np.zeros(len(scale) + 1)
    w[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        sums = np.bincount(row, (w[:-1] * scale)[column], len(y))
        error = 1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))) - y
        slope = np.append(np.bincount(column, error[row], len(scale)) * scale / len(y) + 1e-4 * w[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``SAMPLE`` labelled documents are used. Rows without id or label
    are left out; of several labels for a document, the highest counts. Where
    nothing is labelled toxic, or nothing clean, every text gets the same score.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counted = labelled.mapInArrow(_document_counts, "slot bigint, clean bigint, toxic bigint")
    table = counted.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    slot, clean, toxic = (table[name].to_numpy() for name in ("slot", "clean", "toxic"))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), 30.0 if sizes.get(1) else -30.0)
    ratio = np.log((toxic + 1) / (sizes[1] + 2)) - np.log((clean + 1) / (sizes[0] + 2))
    best = np.lexsort((slot, -np.abs(ratio) / np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))))[:FEATURES]
    slots, ratio = slot[best], ratio[best].astype(np.float32)
    rows = labelled.mapInArrow(_presence(slots), "present binary, toxic int").toArrow()
    packed = np.frombuffer(b"".join(rows["present"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    row, column = np.nonzero(np.unpackbits(packed, axis=1, count=len(slots)))
    weights, bias = fit_logistic(row.astype(np.int32), column.astype(np.int32), ratio, rows["toxic"].to_numpy())
    return ToxicityModel(slots, weights * ratio, bias)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, the probability between 0 and 1 that ``text`` is toxic.

    A column ``toxicity`` that is there already is replaced. A null text scores
    as an empty one. Repeated rows stay, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):  # type: ignore[no-untyped-def]
        return texts.map(shared.value.scorer()).astype("float64")

    return docs.withColumn("toxicity", score("text"))
