"""Token files give back exactly what the tokenizer makes of each text."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from adtide.llm.jobs import tokenizer_definition
from adtide.llm.token_files import WordEncoder, read_file, read_token_files, write_file, write_token_files

TEXTS = ["Hello, world!  it's 2 days", "a b\x1cc\tΣΑΣ İ é", "", None, "<|endoftext|> x<|endoftext|>y", "<|ENDOFTEXT|> It's I'LL Don't", "A\u030a K\u0307. ab.. c,", "word " * 5000, "\n\n", "ñ 東京"]


def whole(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_by_chunks_equals_encoding_whole_texts():
    encoder = WordEncoder(tokenizer_definition(), keep=3)
    for text, ids in zip(TEXTS, whole(TEXTS), strict=True):
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids


def test_documents_come_back_in_order(spark):
    docs = [(10 - i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "first", 1), (5, "again", 1)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, start int").repartition(4)
    got = read_token_files(write_token_files(table, tokenizer_definition(), 2)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(d[0] for d in docs if d[0] is not None)]
    start = 0
    texts = {i: t for i, t, _ in docs if i != 5}
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids[-1] == 2
        if row.doc_id in texts:
            assert ids[:-1] == whole([texts[row.doc_id]])[0]
        start += len(ids)


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert read_token_files(write_token_files(table, tokenizer_definition(), 2)).count() == 0


def test_a_reader_takes_single_documents_and_notices_damage(scratch_dir):
    path = os.path.join(scratch_dir, "ids.zst")
    ids = [struct.pack("<3I", i, 1000 + i, 7 * i) for i in range(50)]
    assert write_file(path, ((i * 2, part) for i, part in enumerate(ids))) == (50, 150)
    assert list(read_file(path, {8})) == [(8, 12, ids[4])]
    with open(path, "rb") as source:
        data = source.read()
    assert zstandard.ZstdDecompressor().decompressobj().decompress(data) == ids[0]
    damaged = os.path.join(scratch_dir, "damaged.zst")
    with open(damaged, "wb") as out:
        out.write(data.replace(ids[4], ids[5], 1))
    assert list(read_file(damaged, {6})) == [(6, 9, ids[3])]
    with pytest.raises(ValueError, match="damaged"):
        list(read_file(damaged, {8}))
