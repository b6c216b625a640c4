"""Classes of near-duplicate documents, by weighted MinHash over shingles of words.

A text is the multiset of its runs of ``WORDS`` words. Its signature follows
BagMinHash: every shingle has Poisson processes over the weights that it could
have, one for each range of weights up to the next power of two. The points of a
process come in order of time, each with a weight and a register. A text sees the
points below its own count of the shingle, and a register keeps the earliest. Two
texts agree in a register with a chance equal to their weighted Jaccard
similarity. Points later than what all registers are sure to hold are never made.

Registers are banded, and texts that share a band may be near copies. They are
compared where they meet: first by their signatures, and where those look alike by
exact overlap. Only links that join two classes leave the task, so a group gives
at most one link per text, however many pairs are in it.

That is done twice. At first each text goes to one of its bands only, which joins
most classes. Then texts go to all their bands that still hold several classes.
Large groups are split into blocks, and pairs of blocks are compared. Texts of a
band's largest class are known to belong together, so their blocks need to meet
only those of the other texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.ngrams import FOLD, MIX, MIX_AGAIN
from adtide.llm.work import stored

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Signatures that agree in this share of the registers are verified; it lies four standard errors under SIMILARITY.
ALIKE = 0.65
#: Texts processed at a time, in bytes.
CHUNK = 2_000_000
#: Texts that a task compares with others or among each other, in bytes of their elements.
BLOCK = 32 << 20
#: Stands for the words that a text lacks to have WORDS; no folded text holds it.
FILLER = [b"\x01"]
FACTOR = 0x5851F42D4C957F2D
HASH_BITS = np.uint64(48)


def mixed(codes: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each number, with all bits well spread, so that hashes of hashes serve as random draws."""
    codes = (codes + np.uint64(salt + 1)) * MIX
    codes = (codes ^ (codes >> np.uint64(30))) * MIX_AGAIN
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


BYTES = mixed(np.arange(256, dtype=np.uint64))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of letters and digits in lower case, filled up to ``WORDS``."""
    words = (text or b"").translate(FOLD).split()
    return words + FILLER * (WORDS - len(words))


def powers(factor: int, count: int) -> np.ndarray:
    row = np.full(count, factor, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


def shingles(texts: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each different shingle of each text, and how often it is there.

    A shingle is a number: the place of the text in the upper 16 bits and a hash in the others.
    """
    line = np.frombuffer(b" " + b" ".join([b" ".join(words) for words in texts]) + b" ", np.uint8)
    blanks = np.flatnonzero(line == 32)
    # Sums of hashed bytes, each times a power of a factor, give every word's hash from two of them.
    sums = np.cumsum(BYTES[line] * powers(FACTOR, len(line)), dtype=np.uint64)
    inverse = powers(pow(FACTOR, -1, 1 << 64), len(line))
    hashes = mixed((sums[blanks[1:] - 1] - sums[blanks[:-1]]) * inverse[blanks[:-1]])
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(words) for words in texts])
    count = len(hashes) - WORDS + 1
    joined = np.zeros(count, np.uint64)
    for at in range(WORDS):
        joined = mixed(joined + hashes[at : at + count], at)
    inside = text[:count] == text[WORDS - 1 :]
    return np.unique((text[:count] << HASH_BITS | joined >> np.uint64(16))[inside], return_counts=True)


def _earliest(shingle: np.ndarray, weight: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Per text and register, the earliest time of a point before the text's ``limit``; infinite where none is."""
    times = np.full(len(limit) * REGISTERS, np.inf)
    low, width = 0, 1
    while (more := weight > low).any():
        text = (shingle[more] >> HASH_BITS).astype(np.int64)
        state, own, time = mixed(shingle[more] << np.uint64(16), low + width), weight[more], np.zeros(more.sum())
        while len(state):
            state = mixed(state, 1)
            time = time - np.log1p(-(state >> np.uint64(11)).astype(float) * 2.0**-53) / (width * REGISTERS)
            early = time <= limit[text]
            state, own, time, text = state[early], own[early], time[early], text[early]
            place = mixed(state, 2)
            register = ((place >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            seen = low + ((place & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) < own
            np.minimum.at(times, (text * REGISTERS + register)[seen], time[seen])
        low, width = low + width, max(1, low + width)
    return times.reshape(-1, REGISTERS)


def signatures(texts: Sequence[list[bytes]]) -> np.ndarray:
    """One row of registers per text."""
    shingle, weight = shingles(texts)
    text = (shingle >> HASH_BITS).astype(np.int64)
    limit = (np.log(REGISTERS) + 4) / np.bincount(text, weight, len(texts))
    times = _earliest(shingle, weight, limit)
    while len(late := np.flatnonzero(np.isinf(times).any(axis=1))):
        limit[late] *= 2
        again = np.isin(text, late)
        times[late] = _earliest(shingle[again], weight[again], limit)[late]
    return times.view(np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in lists of about ``CHUNK`` bytes of text; texts come last in a row."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            held.append(tuple(value.as_py() for value in row))
            size += len(held[-1][-1] or b"")
            if size >= CHUNK or len(held) >= 1 << 14:
                yield held
                held, size = [], 0
    if held:
        yield held


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches):
        texts = [words_of(text) for _, text in rows]
        copies = [xxhash.xxh3_128_digest(b" ".join(words)) for words in texts]
        first = {copy: at for at, copy in reversed(list(enumerate(copies)))}
        registers = signatures([texts[at] for at in first.values()])
        bands = np.zeros((len(first), BANDS), np.uint64)
        for row in range(ROWS):
            bands = mixed(bands + registers[:, row::ROWS], row)
        short = (mixed(registers) >> np.uint64(56)).astype(np.uint8)
        place = {copy: at for at, copy in enumerate(first)}
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([key for key, _ in rows], pa.int64()),
            "copy": copies,
            "bands": pa.array([bands[place[copy]].view(np.int64) for copy in copies], pa.list_(pa.int64())),
            "signature": [short[place[copy]].tobytes() for copy in copies],
        })


def elements(texts: Sequence[list[bytes]]) -> list[np.ndarray]:
    """Each text's shingles as a set of 32-bit numbers, in which a repeated shingle has a number for every time.

    Two texts of ``n`` shingles share about ``n * n / 2 ** 32`` numbers by chance, too few to matter.
    """
    shingle, count = shingles(texts)
    time = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    number = mixed(np.repeat(shingle << np.uint64(16), count) + time.astype(np.uint64)) >> np.uint64(32)
    text = np.repeat(shingle >> HASH_BITS, count).astype(np.int64)
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    return [np.unique(part).astype(np.uint32) for part in np.split(number, ends[:-1])]


def _with_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches):
        found = elements([words_of(row[-1]) for row in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[at] for row in rows], kind) for at, kind in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            + [pa.array([part.tobytes() for part in found], pa.binary())],
            ["doc_id", "signature", "met", "elements"],
        )


def joining_links(group: np.ndarray, signature: np.ndarray, texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of near copies, as places, that join all classes of ``group`` that have such a pair."""
    group, size = group.copy(), np.array([len(text) for text in texts])
    numbers = np.split(np.unique(np.concatenate(texts), return_inverse=True)[1], np.cumsum(size)[:-1])
    own = np.zeros(max(part.max() for part in numbers) + 1, bool)
    for at in range(len(texts) - 1):
        others = at + 1 + np.flatnonzero(group[at + 1 :] != group[at])
        others = others[np.minimum(size[others], size[at]) >= SIMILARITY * np.maximum(size[others], size[at])]
        others = others[(signature[others] == signature[at]).mean(axis=1) >= ALIKE]
        if not len(others):
            continue
        own[numbers[at]] = True
        shared = np.array([own[numbers[other]].sum() for other in others])
        own[numbers[at]] = False
        near = others[shared / (size[others] + size[at] - shared) >= SIMILARITY]
        joined, first = np.unique(group[near], return_index=True)
        yield from ((at, int(other)) for other in near[first])
        group[np.isin(group, joined)] = group[at]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each cell; a cell's rows follow each other, and only one cell is held."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        ids, group, signature, texts = zip(*rows, strict=True)
        signature = np.frombuffer(b"".join(signature), np.uint8).reshape(-1, REGISTERS)
        found = list(joining_links(np.array(group), signature, [np.frombuffer(text, np.uint32) for text in texts]))
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[side]] for pair in found], pa.int64()) for side in (0, 1)], ["doc_id", "other"])

    cell, held = None, []
    for batch in batches:
        for *place, doc_id, group, signature, text in zip(*batch.columns, strict=True):
            place = [part.as_py() for part in place]
            if place != cell:
                if len(held) > 1:
                    yield links(held)
                cell, held = place, []
            held.append((doc_id.as_py(), group.as_py(), signature.as_py(), text.as_py()))
    if len(held) > 1:
        yield links(held)


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every linked document but the smallest of its class, which is the class id.

    Each step ties all neighbours of a document to the smallest of them; steps
    double how far a link reaches.
    """
    edges, last = stored(links.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        last = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        far = stored(far, "links")
        least = far.groupBy("a").agg(F.min("b").alias("to"))
        near = far.join(least, "a").where("b > to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = stored(near.unionByName(least.select("a", F.col("to").alias("b"))).distinct(), "links")


def _links(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Links that join the classes of texts placed in the same ``band``.

    ``placed`` has ``band``, ``doc_id``, ``class_id``, ``size`` and ``apart``.
    Texts that are not ``apart`` meet only those that are, unless they share a block.
    """
    apart, size = F.col("apart"), F.col("size")

    def blocks(side: Column) -> Column:
        return F.greatest(F.ceil(F.coalesce(F.sum(F.when(side, size)), F.lit(0)) / BLOCK), F.lit(1))

    counts = placed.groupBy("band").agg(blocks(~apart).alias("n_main"), blocks(apart).alias("n_apart"))
    main, side = F.sequence(F.lit(0).cast("bigint"), F.col("n_main") - 1), F.sequence(F.lit(0).cast("bigint"), F.col("n_apart") - 1)
    block = F.pmod(F.xxhash64("doc_id"), F.when(apart, F.col("n_apart")).otherwise(F.col("n_main")))

    def cell(x: Column, y: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"))

    with_main = F.transform(main, lambda other: cell(other, F.col("block")))
    # Negative numbers keep the meetings of two blocks apart from those with a main block.
    with_side = F.transform(F.filter(side, lambda other: other != F.col("block")), lambda other: cell(-1 - F.least(other, "block"), F.greatest(other, "block")))
    cells = F.when(apart, F.concat(with_main, with_side)).otherwise(F.transform(side, lambda other: cell(F.col("block"), other)))
    dealt = placed.join(counts, "band").withColumn("block", block).select("band", "doc_id", "class_id", F.inline(cells))
    rows = dealt.join(members.select("doc_id", "signature", "elements"), "doc_id").repartition("band", "x", "y").sortWithinPartitions("band", "x", "y", "doc_id")
    return rows.select("band", "x", "y", "doc_id", "class_id", "signature", "elements").mapInArrow(_compare, "doc_id bigint, other bigint")


def _classes(members: DataFrame) -> DataFrame:
    """The classes of texts that ``met`` others in some bands, as ``components`` gives them."""
    size = F.octet_length("elements").alias("size")
    one = members.select("doc_id", F.col("doc_id").alias("class_id"), F.array_min("met").alias("band"), size)
    # The first text of a band meets all its blocks, so that copies in different blocks are joined through it.
    one = one.join(one.groupBy("band").agg(F.min("doc_id").alias("first")), "band").withColumn("apart", F.col("doc_id") == F.col("first"))
    classes = components(_links(members, one))

    every = members.select("doc_id", F.explode("met").alias("band"), size).join(classes, "doc_id", "left")
    every = every.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sizes = every.groupBy("band", "class_id").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("band").agg(F.max_by("class_id", F.struct("size", "class_id")).alias("main"), F.count("*").alias("classes"))
    mixed_bands = every.join(largest.where("classes > 1"), "band").withColumn("apart", F.col("class_id") != F.col("main"))
    return components(_links(members, mixed_bands).unionByName(classes.withColumnRenamed("class_id", "other")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; documents of a class are near copies of each other.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked where the multisets of their runs of five words overlap by 0.8 or
    more, and linked documents share a class, whose id is the smallest
    ``doc_id`` in it. Case and punctuation don't count. A text of fewer than
    five words is one run. Texts without words, null ones included, are copies
    of each other. Repeated rows are returned as often as they come. A row
    without ``doc_id`` has no class. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    sketches = texts.where("doc_id is not null").mapInArrow(_sketch, "doc_id bigint, copy binary, bands array<bigint>, signature binary")
    sketches = stored(sketches, "sketches")
    firsts = stored(sketches.groupBy("copy").agg(F.min("doc_id").alias("first")), "copies")

    banded = stored(sketches.join(firsts.withColumnRenamed("first", "doc_id"), ["copy", "doc_id"], "left_semi"), "distinct-texts")
    keys = banded.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    met = keys.join(shared, "band").groupBy("doc_id").agg(F.collect_list("band").alias("met"))
    meeting = texts.join(banded.select("doc_id", "signature").join(met, "doc_id"), "doc_id").select("doc_id", "signature", "met", "text")
    members = stored(meeting.mapInArrow(_with_elements, "doc_id bigint, signature binary, met array<bigint>, elements binary"), "meeting-texts")
    classes = _classes(members)
    classes = classes.withColumnRenamed("doc_id", "first")
    known = sketches.select("doc_id", "copy").join(firsts, "copy").join(classes, "first", "left")
    named = known.select("doc_id", F.coalesce("class_id", "first").alias("class_id"))
    return named.unionByName(docs.where("doc_id is null").select(F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("class_id")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the document with the smallest ``doc_id`` stays.

    Of repeated rows one stays. Rows without ``doc_id`` have no class and all stay.
    """
    keys = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(keys, "doc_id", "left_semi").select(docs.columns)
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
