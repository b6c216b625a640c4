"""Token ids of documents in seekable compressed files.

A file holds one zstandard frame per document, in the order of the documents.
A frame's content is the document's ids as little-endian unsigned 32-bit
integers. Two skippable frames follow: the document ids, and the seek table of
the public zstandard seekable format, which gives each frame's compressed and
original size and checksum. A reader therefore fetches and decompresses only the
documents it wants, and any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtide.llm.work import stored
from adtide.sources.tables import run_dir

#: Numbers of the zstandard seekable format: frame magics, and the flag for checksums.
SEEK_FRAME = 0x184D2A5E
SEEK_FOOTER = 0x8F92EAB1
CHECKSUMS = 0x80
#: The skippable frame that holds the document ids, as signed 64-bit integers.
IDS_FRAME = 0x184D2A50
NO_ID = -(2**63)
#: For each byte of UTF-8 text: ASCII letters in lower case, and a line break as the blank it counts for.
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 10 else b for b in range(256))
MANIFEST = "part int, path string, n_docs bigint, n_tokens bigint"


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and splits words from punctuation.

    Such a tokenizer treats each chunk between blanks on its own, so the ids of
    a chunk are kept and looked up when it comes again. A chunk of ASCII
    letters is a single word already and needs only the tokenizer's model. At
    most ``keep`` chunks are held.
    """

    def __init__(self, definition: str, keep: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.keep = keep
        self.known: dict[str, bytes] = {"": b""}

    def _chunk(self, chunk: str) -> bytes:
        if chunk in self.known:
            return self.known[chunk]
        t, word = self.tokenizer, chunk.isascii() and chunk.islower()
        if word and chunk.isalpha():
            ids = [x.id for x in t.model.tokenize(chunk)]
        elif word and chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():
            return self._chunk(chunk[:-1]) + self._chunk(chunk[-1])
        elif any(token in chunk for token in self.added):
            ids = t.encode(chunk, add_special_tokens=False).ids
        else:
            clean = t.normalizer.normalize_str(chunk)
            ids = [x.id for piece, _ in t.pre_tokenizer.pre_tokenize_str(clean) for x in t.model.tokenize(piece)]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        known, lowered = self.known, text.encode("utf-8", "replace").translate(LOWER).decode()
        chunks = (text if any(token in lowered for token in self.added) else lowered).split(" ")
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > self.keep:
                known.clear()
            for c in chunks:
                if c not in known:
                    known[c] = self._chunk(c)
            return b"".join([known[c] for c in chunks])


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so what it has seen serves later tasks too."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs as one file; gives the numbers of documents and ids."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
    table, keys, tokens = bytearray(), [], 0
    with system.open_output_stream(name, compression=None) as out:
        for key, ids in documents:
            frame = compress(ids)
            out.write(frame)
            table += struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
            keys.append(NO_ID if key is None else key)
            tokens += len(ids) // 4
        listed = np.asarray(keys, "<i8").tobytes()
        out.write(struct.pack("<II", IDS_FRAME, len(listed)) + listed)
        out.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + bytes(table))
        out.write(struct.pack("<IBI", len(keys), CHECKSUMS, SEEK_FOOTER))
    return len(keys), tokens


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, its ids)`` of the wanted documents, or of all.

    Raises ``ValueError`` if a document's content doesn't match its checksum.
    """
    system, name = fs.FileSystem.from_uri(path)
    decompress = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(name) as source:
        size = source.size()
        n, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(source.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        keys = np.frombuffer(source.read_at(8 * n, size - 9 - 12 * n - 8 - 8 * n), "<i8").tolist()
        offsets = np.cumsum(table[:, 0]) - table[:, 0]
        before = (np.cumsum(table[:, 1]) - table[:, 1]) // 4
        for i, key in enumerate(keys):
            if wanted is None or key in wanted:
                length, original, checksum = table[i].tolist()
                ids = decompress(source.read_at(length, int(offsets[i])), max_output_size=original) if original else b""
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"document {key} in {path} is damaged")
                yield None if key == NO_ID else key, int(before[i]), ids


def _writer(folder: str, definition: Broadcast, end: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(definition.value), TaskContext.get()
        documents = (
            (key.as_py(), encoder.encode(text.as_py() or "") + end)
            for batch in batches
            for key, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        # A repeated attempt writes a file of its own; the manifest names the one that counts.
        path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
        n, tokens = write_file(path, documents)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([task.partitionId()], pa.int32()), "path": [path], "n_docs": [n], "n_tokens": [tokens]}
        )

    return run


def write_token_files(docs: DataFrame, definition: str, end_id: int, order: list[Column] | None = None) -> DataFrame:
    """Encode every document and write the ids; gives the manifest, one row per file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the JSON text of a tokenizer that lower-cases, drops white
    space and splits words from punctuation. ``end_id`` closes each document. Files follow each other in the order of
    ``order``, by default ``doc_id``. A null text counts as empty and so has
    only the end id. A null ``doc_id`` comes first. Repeated rows are written
    as often as they come. An empty table gives files without documents.
    """
    spark = docs.sparkSession
    keys = order or [F.col("doc_id"), F.xxhash64("text")]
    names = [f"_order_{i}" for i in range(len(keys))]
    laid = docs.select(F.col("doc_id").cast("bigint"), "text", *(k.alias(n) for k, n in zip(keys, names, strict=True)))
    laid = laid.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    run = _writer(run_dir(spark, "token-files"), spark.sparkContext.broadcast(definition), struct.pack("<I", end_id))
    return stored(laid.mapInArrow(run, MANIFEST), "token-manifest")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        keys, starts, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
        )

    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            rows, held = [], 0
            for key, before, ids in read_file(path):
                rows.append((key, first + before, ids))
                held += len(ids)
                if held > 8_000_000:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The manifest has one
    row per file, so numbering the files is cheap at any size.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(_reader, "doc_id bigint, start bigint, ids binary")
