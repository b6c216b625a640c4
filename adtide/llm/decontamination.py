"""Finding benchmark questions and answers inside documents.

Texts are compared as sequences of words: ASCII letters in lower case, digits
and every non-ASCII character make words, all else separates them. Each run of
``window`` words of a benchmark item is a pattern (a shorter item is one
pattern), and one Aho-Corasick automaton over all patterns reads each document
once. A benchmark beyond ``block_words`` words is split over several automata,
which read the documents one after the other, so the memory of a task stays
bounded whatever the benchmark's size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For each byte of UTF-8 text: itself if a word holds it, in lower case, else a blank.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, "
    "spans array<struct<start: bigint, end: bigint>>"
)
STATE = "doc_id bigint, text string, hits array<bigint>, items array<string>"


def folded_words(text: str | None) -> list[bytes]:
    """The text's words in comparable form, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton whose patterns are the windows of ``(item id, text)`` rows, with the ids that hold each."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = folded_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            pattern = f" {b' '.join(part).decode('latin-1')} "
            owners.setdefault(pattern, (len(part), set()))[1].update([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for pattern, (n, ids) in owners.items():
        automaton.add_word(pattern, (n, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Positions of the words inside any occurrence of a pattern, and the ids of the items found."""
    if not words or automaton.kind != ahocorasick.AHOCORASICK:
        return np.empty(0, np.int64), set()
    line = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return np.empty(0, np.int64), set()
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(blanks, [end for end, _ in found])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, ends - [n for _, (n, _) in found], 1)
    np.add.at(edges, ends, -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0), set().union(*(ids for _, (_, ids) in found))


def original_spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that runs of hit words cover."""
    bounds = [m.span() for m in UPPER_WORD.finditer(text)]
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    return [{"start": bounds[run[0]][0], "end": bounds[run[-1]][1]} for run in runs]


def _scanner(shared: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, hits, items in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                words = folded_words(text)
                new, ids = scan(words, shared.value)
                hits = np.union1d(np.asarray(hits, np.int64), new) if len(new) else np.asarray(hits, np.int64)
                items = sorted(ids.union(items))
                if last:
                    spans = original_spans(text, hits) if len(hits) else []
                    rows.append((doc, len(words), len(hits), items, spans))
                else:
                    rows.append((doc, text, hits.tolist(), items))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _kinds(last), strict=True)]
                if rows
                else [pa.array([], kind) for kind in _kinds(last)],
                names=_names(last),
            )

    return run


def _names(last: bool) -> list[str]:
    return ["doc_id", "n_words", "n_hit", "items", "spans"] if last else ["doc_id", "text", "hits", "items"]


def _kinds(last: bool) -> list[pa.DataType]:
    ids = pa.list_(pa.string())
    if last:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [pa.int64(), pa.int64(), pa.int64(), ids, pa.list_(span)]
    return [pa.int64(), pa.string(), pa.list_(pa.int64()), ids]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 30_000
) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. The result has ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence), ``items`` (ids of the items found,
    sorted as text) and ``spans`` (the covered character ranges of the original
    text). A null or empty text has no words and no hits. Repeated documents
    give repeated rows. Repeated items count once, and items without an id
    cause hits but are not listed. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    rough = F.coalesce(F.length("text"), F.lit(0)) / 2 + 1
    words = benchmark.agg(F.sum(rough).alias("n")).first()["n"] or 0
    blocks = int(words // block_words) + 1
    items = benchmark.select(F.col("item_id").cast("string"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    state = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items")
    )
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in items.where(F.col("block") == block).collect()]
        shared = spark.sparkContext.broadcast(build_automaton(rows, window))
        last = block == blocks - 1
        state = state.mapInArrow(_scanner(shared, last), SCHEMA if last else STATE)
    return state
