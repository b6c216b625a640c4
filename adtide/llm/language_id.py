"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of n-grams of
one to three characters that both hold, scaled so that a text has kernel 1 with
itself. ``LANDMARKS`` labelled texts stand for the whole training set (the
Nyström method), and a kernel ridge regression per language, one against the
rest, is fitted over them. Texts are scored in batches: one matrix product gives
the kernels with all landmarks, a second one the score of each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.ngrams import FOLD, mixed

ORDERS = (1, 2, 3)
BITS = 13
#: Labelled texts to learn from, at most, per language; they are chosen by a hash of their id.
SAMPLE = 500
LANDMARKS = 128
RIDGE = 1e-4
BATCH = 256
UNDETERMINED = "und"


def character_slots(text: str | None) -> np.ndarray:
    """The slots of all n-grams of characters in the text's words in lower case, with one blank around each; with repeats."""
    words = (text or "").lower().encode("utf-8", "replace").translate(FOLD).split()
    line = np.frombuffer((b" " + b" ".join(words) + b" ").decode().encode("utf-32-le") if words else b"", np.uint32).astype(np.uint64)
    parts, codes = [], np.zeros(len(line), np.uint64)
    for n in range(1, min(max(ORDERS), len(line)) + 1):
        # A character takes 21 bits, so three fit into a number.
        codes = codes[: len(line) - n + 1] << np.uint64(21) | line[n - 1 :]
        if n in ORDERS:
            parts.append(mixed(codes, n) >> np.uint64(64 - BITS))
    return np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)


def presence(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: 1 in the slot of each n-gram it holds, scaled to length 1."""
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[character_slots(text)] = 1
        row /= max(1.0, np.sqrt(row.sum()))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """The landmarks' n-grams, and each language's weight of the kernel with each landmark."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = presence(texts) @ self.landmarks.T @ self.weights
        best = scores.argmax(axis=1)
        sure = np.clip((1 + scores[np.arange(len(texts)), best]) / 2, 0, 1)
        return [
            (self.languages[k], float(s)) if any(map(str.isalpha, text or "")) else (UNDETERMINED, 0.0)
            for text, k, s in zip(texts, best, sure, strict=True)
        ]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.packbits(presence([text.as_py()])[0] > 0).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "present"])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``.

    Up to ``SAMPLE`` texts per language are used, and the landmarks are spread
    over the languages. Rows without text or language are left out. Without
    any rows, every text is undetermined.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    keys = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
    chosen = keys.withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE).select("doc_id").distinct()
    rows = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang").join(chosen, "doc_id", "left_semi")
    table = rows.select("lang", "text").mapInArrow(_packed, "lang string, present binary").toArrow().sort_by([("lang", "ascending"), ("present", "ascending")])
    names = np.asarray(table["lang"].to_pylist(), object)
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel((), np.empty(0), np.empty(0))
    x = np.unpackbits(np.frombuffer(b"".join(table["present"].to_pylist()), np.uint8).reshape(len(names), -1), axis=1).astype(np.float32)
    x /= np.maximum(1, np.sqrt(x.sum(axis=1, keepdims=True)))
    each = max(1, LANDMARKS // len(languages))
    picked = np.concatenate([places[np.linspace(0, len(places) - 1, min(each, len(places))).astype(int)] for places in (np.flatnonzero(names == n) for n in languages)])
    landmarks = x[picked]
    kernel, among = (x @ landmarks.T).astype(float), (landmarks @ landmarks.T).astype(float)
    goal = np.where(names[:, None] == np.asarray(languages, object), 1.0, -1.0)
    weights = np.linalg.lstsq(kernel.T @ kernel + RIDGE * len(x) * among, kernel.T @ goal, rcond=1e-10)[0]
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each document.

    A text that is null or has no letter gets ``und`` and score 0. Other
    columns are ignored. Repeated rows give repeated rows, and an empty table
    an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                names, scores = zip(*shared.value.predict(batch.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
