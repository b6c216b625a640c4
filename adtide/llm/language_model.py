"""Scoring texts with prediction by partial matching over bytes.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, with the number
of times that each byte followed them in the texts it learns from. A byte is
predicted from the longest context that occurred; where it never followed that
one, the model escapes to the next shorter context. What the longer context could
have predicted is excluded there, so the chances of all bytes add up to 1. Each
of the ``d`` different followers of a context gives up half a count, which makes
the chance of an escape ``d / 2`` of the context's count.

The trie grows with the corpus and no task holds all of it. Texts are packed into
blocks of about ``BLOCK`` bytes. A block asks once for each different context
and byte in it. The questions go to the task that has the part of the trie
for the context's nearest three bytes, and the answers come back to the block.
Words are counted in the same way, for the scores of a model of single words: a
block asks for its different words in half as many parts as there are blocks.
"""

from __future__ import annotations

import binascii
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.work import stored

ORDER = 5
#: The order of the longest contexts of which every task has all counts; there are at most 2 ** 24 with their followers.
SHARED_ORDER = 2
BLOCK = 8_000_000
#: Bytes of a block whose contexts are held at a time.
PART = 1 << 20
#: The byte that ends a text; UTF-8 never uses it.
END = b"\xff"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BYTE = np.uint64(8)

PACKED = "block bigint, ids array<bigint>, lines binary, words array<binary>, seen array<bigint>, grams binary, followed binary"
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


class Level(NamedTuple):
    """All contexts of one length with a byte after each, sorted; the arrays are parallel.

    ``grams`` holds the context, its nearest byte on top, and the following byte
    at the bottom. ``seen`` counts it, ``total`` and ``kinds`` count all and all
    different followers of the context. ``below`` is the log10 chance of the byte
    in shorter contexts, once this one has been left.
    """

    grams: np.ndarray
    seen: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    below: np.ndarray


def shorter(grams: np.ndarray) -> np.ndarray:
    """The grams without the farthest byte of their contexts."""
    return (grams >> BYTE >> BYTE << BYTE) | (grams & np.uint64(255))


def chance(seen: np.ndarray, total: np.ndarray, kinds: np.ndarray, below: np.ndarray) -> np.ndarray:
    """log10 chance of a byte in a context, or of the escape from it and the byte in a shorter one."""
    count = np.where(seen > 0, 2 * seen - 1, kinds)
    return np.where(total > 0, np.log10(np.maximum(count, 1) / np.maximum(2 * total, 1)), 0) + np.where(seen > 0, 0, below)


def next_level(grams: np.ndarray, seen: np.ndarray, lower: Level | None) -> Level:
    contexts = grams >> BYTE
    starts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[: len(grams)])
    sizes = np.diff(np.append(starts, len(grams)))

    def per_context(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(values, starts), sizes) if len(starts) else values

    total, kinds = per_context(seen), per_context((seen > 0).astype(np.int64))
    if lower is None:
        return Level(grams, seen, total, kinds, -np.log10(np.maximum(1, 256 - kinds)))
    at = np.searchsorted(lower.grams, shorter(grams))
    excluded = per_context(np.where(seen > 0, lower.seen[at], 0))
    below = chance(lower.seen[at], lower.total[at] - excluded, lower.kinds[at] - kinds, lower.below[at])
    return Level(grams, seen, total, kinds, below)


def trie(grams: np.ndarray, seen: np.ndarray, levels: int, lower: Level | None = None) -> Level:
    """The longest of ``levels`` levels built on top of ``lower``, from all its sorted grams and their counts."""
    counted = [(grams, seen)]
    for _ in range(levels - 1):
        fewer, place = np.unique(shorter(counted[-1][0]), return_inverse=True)
        total = np.zeros(len(fewer), np.int64)
        np.add.at(total, place, counted[-1][1])
        counted.append((fewer, total))
    for level in reversed(counted):
        lower = next_level(*level, lower)
    return lower


def code_lengths(level: Level) -> np.ndarray:
    """log10 chance of each gram's byte after its context."""
    return chance(level.seen, level.total, level.kinds, level.below)


def gram_parts(lines: Sequence[bytes], order: int = ORDER) -> Iterator[np.ndarray]:
    """Every byte of the lines and their ends, each with the ``order`` bytes before it; ends stand before a line."""
    text = np.frombuffer(END * order + b"".join([line + END * order for line in lines]), np.uint8)
    # Of the ends after a line only the first is a part of it.
    runs = np.array([[len(line) + 1, order - 1] for line in lines], int).reshape(-1)
    kept = np.repeat(np.tile([True, False], len(lines)), runs)
    for start in range(0, len(kept), PART):
        wide = text[start : start + PART + order].astype(np.uint64)
        grams = wide[order:].copy()
        for back in range(1, order + 1):
            grams |= wide[order - back : len(wide) - back] << np.uint64(8 * (order + 1 - back))
        yield grams[kept[start : start + PART]]


def counted_grams(lines: Sequence[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The different grams of the lines, sorted, and how often each is there."""
    parts = [np.unique(part, return_counts=True) for part in gram_parts(lines, order)]
    return merged_counts([part for part, _ in parts], [count for _, count in parts])


def merged_counts(grams: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All different grams of several sorted lists, sorted, with the sums of their counts."""
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    # A stable sort merges lists that are sorted already.
    order = np.argsort(every, kind="stable")
    every, count = every[order], np.concatenate([np.zeros(0, np.int64), *counts])[order]
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[starts], np.add.reduceat(count, starts) if len(starts) else count


def looked_up(asked: np.ndarray, grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The length of each gram that is asked for; all are in the sorted ``grams``.

    They are sorted first, since many are equal and neighbours are found faster.
    A gram takes 48 bits, so its place among 65536 fits beside it.
    """
    found, place = np.empty(len(asked), lengths.dtype), np.arange(1 << 16, dtype=np.uint64)
    for at in range(0, len(asked), 1 << 16):
        part = asked[at : at + (1 << 16)]
        ranked = np.sort(part << np.uint64(16) | place[: len(part)])
        gram = ranked >> np.uint64(16)
        new = np.append(True, gram[1:] != gram[:-1])
        found[at : at + (1 << 16)][ranked & np.uint64(0xFFFF)] = lengths[np.searchsorted(grams, gram[new])][np.cumsum(new) - 1]
    return found


def _compressed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(numbers.tobytes())


def _decompressed(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def numbered_words(lines: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the lines and their ends, sorted; each line's words and end as places in them; and where each line starts."""
    split = pc.split_pattern(pa.array([line + b" " if line else line for line in lines], pa.binary()), " ")
    found = split.flatten().dictionary_encode()
    order = pc.sort_indices(found.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found.dictionary.take(pa.array(order)), place[found.indices.to_numpy()], split.offsets.to_numpy()


def _packed(documents: list[tuple[int | None, bytes, bool]]) -> pa.RecordBatch:
    words, place, starts = numbered_words([line for _, line, _ in documents])
    learning = np.repeat([learn for _, _, learn in documents], np.diff(starts))
    learnt, seen = counted_grams([line for _, line, learn in documents if learn])
    others, _ = counted_grams([line for _, line, learn in documents if not learn])
    grams, followed = merged_counts([learnt, others], [seen, np.zeros(len(others), np.int64)])
    lines = zstandard.ZstdCompressor().compress(b"\n".join([line for _, line, _ in documents]))
    columns = {
        "block": [uuid.uuid4().int >> 65],
        "ids": pa.array([[key for key, _, _ in documents]], pa.list_(pa.int64())),
        "lines": [lines],
        "words": pa.ListArray.from_arrays([0, len(words)], words),
        "seen": [np.bincount(place, learning, len(words)).astype(np.int64)],
        "grams": [_compressed(grams)],
        "followed": [_compressed(followed)],
    }
    return pa.RecordBatch.from_pydict(columns)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for key, text, learn in zip(*batch.columns, strict=True):
            # END can only be in a text that isn't valid UTF-8.
            line = b" ".join((text.as_py() or b"").translate(LOWER, END).split())
            held.append((key.as_py(), line, learn.as_py()))
            size += len(line) + ORDER
            if size >= BLOCK:
                yield _packed(held)
                held, size = [], 0
    if held:
        yield _packed(held)


def _strings(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The numbers as byte strings, cut at ``bounds``."""
    offsets = (bounds * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))])


def _one_a_line(words: pa.Array) -> bytes:
    """The words, none of which has a line break, as one text."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"\n")[0].as_py()


def word_parts(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each word is counted in, and the order of the words by part."""
    part = np.array([binascii.crc32(word) % parts for word in _one_a_line(words).split(b"\n")])
    return part, np.argsort(part, kind="stable")


def word_questions(block: int, words: pa.Array, seen: np.ndarray, parts: int) -> pa.RecordBatch:
    """The words of a block and how often it learns from each, a row for each part that counts some of them."""
    part, order = word_parts(words, parts)
    found, starts = np.unique(part[order], return_index=True)
    words, seen, ends = words.take(pa.array(order)), seen[order], np.append(starts[1:], len(order))
    columns = {
        "block": pa.array([block] * len(found), pa.int64()),
        "part": found,
        "words": [zstandard.compress(_one_a_line(words[start:end])) for start, end in zip(starts, ends, strict=True)],
        "seen": [_compressed(seen[start:end]) for start, end in zip(starts, ends, strict=True)],
    }
    return pa.RecordBatch.from_pydict(columns)


def _word_questions(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, seen in zip(*batch.columns, strict=True):
                yield word_questions(block.as_py(), words.values, seen.values.to_numpy(), parts)

    return run


def _word_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the words of each question were learnt; a last row without a block has the sum and number of all learnt words."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    asked = pc.split_pattern(pa.array([zstandard.decompress(row["words"]) for row in rows], pa.binary()), "\n")
    found = asked.flatten().dictionary_encode()
    place = found.indices.to_numpy()
    seen = np.concatenate([np.zeros(0, np.int64), *(_decompressed(row["seen"], np.int64) for row in rows)])
    totals = np.bincount(place, seen, len(found.dictionary)).astype(np.int64)
    counts = np.split(totals[place], asked.offsets.to_numpy()[1:-1])
    answers = [{"block": row["block"], "part": row["part"], "counts": _compressed(count)} for row, count in zip(rows, counts, strict=False)]
    size = {"tokens": int(totals.sum()), "kinds": np.count_nonzero(totals)}
    kinds = {"block": pa.int64(), "part": pa.int64(), "counts": pa.binary(), "tokens": pa.int64(), "kinds": pa.int64()}
    yield pa.RecordBatch.from_pylist([*answers, size], pa.schema(kinds))


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams, followed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found, seen = _decompressed(grams), _decompressed(followed, np.int64)
            for _ in range(ORDER - SHARED_ORDER):
                found = shorter(found)
            short, place = np.unique(found, return_inverse=True)
            total = np.zeros(len(short), np.int64)
            np.add.at(total, place, seen)
            yield pa.RecordBatch.from_arrays([pa.array(short.astype(np.int64)), pa.array(total)], ["gram", "seen"])


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, grams, followed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found, seen = _decompressed(grams), _decompressed(followed, np.int64)
            route = (found >> np.uint64(8 * (ORDER - SHARED_ORDER))).astype(np.int64)
            bounds = np.append(np.flatnonzero(np.append(True, route[1:] != route[:-1])), len(route))
            columns = [pa.array([block] * (len(bounds) - 1), pa.int64()), pa.array(route[bounds[:-1]]), _strings(found, bounds), _strings(seen.astype(np.uint32), bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "route", "grams", "followed"])


def _answers(short: Callable[[], Level]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        strings = rows["grams"].to_pylist()
        grams, place = np.unique(np.frombuffer(b"".join(strings), np.uint64), return_inverse=True)
        followed = np.frombuffer(b"".join(rows["followed"].to_pylist()), np.uint32)
        seen = np.bincount(place, followed, len(grams)).astype(np.int64)
        lengths = code_lengths(trie(grams, seen, ORDER - SHARED_ORDER, short()))[place].astype(np.float32)
        bounds = np.cumsum([0, *map(len, strings)]) // 8
        for at in range(0, rows.num_rows, 10_000):
            part = rows.slice(at, 10_000).combine_chunks()
            cut = bounds[at : at + part.num_rows + 1]
            answers = _strings(lengths[cut[0] : cut[-1]], cut - cut[0])
            yield from pa.table({"block": part["block"], "route": part["route"], "lengths": answers}).to_batches()

    return run


def _scores(total: int, kinds: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.drop_columns("counts").to_pylist()[0]
        lines = zstandard.ZstdDecompressor().decompress(row["lines"]).split(b"\n")
        lengths, grams = np.frombuffer(b"".join(answers.sort_by("route")["lengths"].to_pylist()), np.float32), _decompressed(row["grams"])
        chances, at = np.empty(sum(len(line) + 1 for line in lines), np.float32), 0
        for part in gram_parts(lines):
            chances[at : at + len(part)] = looked_up(part, grams, lengths)
            at += len(part)
        scores = np.add.reduceat(chances, np.cumsum([0, *(len(line) + 1 for line in lines[:-1])]), dtype=float)
        words, place, starts = numbered_words(lines)
        answered = sorted(block["counts"].to_pylist()[0], key=lambda answer: answer["part"])
        counts = np.empty(len(words), np.int64)
        counts[word_parts(words, parts)[1]] = np.concatenate([_decompressed(answer["counts"], np.int64) for answer in answered])
        alone = np.log10((counts + 0.1) / (total + 0.1 * (kinds + 1)))
        columns = {
            "doc_id": pa.array(row["ids"], pa.int64()),
            "n_tokens": np.diff(starts).astype(np.int64),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[place], starts[:-1]),
            "base_score": np.add.reduceat(alone[place], starts[:-1]),
            "score": scores,
        }
        return pa.table(columns)

    return run


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """log10 probability of every document under a model learnt from those where ``learn`` is true.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is
    taken as its words, with ASCII letters in lower case and one blank between
    them, and its end. The result has

    - ``doc_id``, ``n_tokens`` (words and the end) and ``n_known`` (those that occur in the texts learnt from),
    - ``train_tokens``, the number of tokens learnt from,
    - ``base_score``, by how often each token occurs on its own, with 0.1 added to each count,
    - ``score``, by the byte contexts.

    A null text counts as empty and has only the end. Where ``learn`` is null, a
    text is not learnt from. Repeated rows are learnt and returned as often as
    they come. With nothing to learn from, all bytes are equally likely. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), F.coalesce(learn, F.lit(False)).alias("learn"))
    packed = stored(rows.mapInArrow(_pack, PACKED), "packed-texts")
    blocks = max(1, packed.count())

    parts = blocks // 2 + 1
    words = packed.select("block", "words", "seen").mapInArrow(_word_questions(parts), "block bigint, part bigint, words binary, seen binary")
    answered = words.repartition(parts, "part").mapInArrow(_word_answers, "block bigint, part bigint, counts binary, tokens bigint, kinds bigint")
    answered = stored(answered, "word-counts")
    size = answered.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("tokens", "kinds"))).first()
    counted = answered.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("counts"))

    short = packed.select("grams", "followed").mapInArrow(_short_counts, "gram bigint, seen bigint").groupBy("gram").agg(F.sum("seen").alias("seen"))
    table = short.orderBy("gram").toArrow()
    shared = spark.sparkContext.broadcast((table["gram"].to_numpy().astype(np.uint64), table["seen"].to_numpy()))
    questions = packed.select("block", "grams", "followed").mapInArrow(_questions, "block bigint, route bigint, grams binary, followed binary")
    answers = questions.repartition(blocks, "route").mapInArrow(
        _answers(lambda: trie(*shared.value, SHARED_ORDER + 1)), "block bigint, route bigint, lengths binary"
    )
    asked = packed.select("block", "ids", "lines", "grams").join(counted, "block").groupBy("block")
    scored = asked.cogroup(answers.groupBy("block")).applyInArrow(_scores(size.tokens, size.kinds, parts), SCORES)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(size.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
