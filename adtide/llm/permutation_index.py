"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees its nearest pivots, and
vectors near each other see them in nearly the same order. The index holds, for
each shard of about ``SHARD`` vectors and each pivot, an inverted file: the rank
of the pivot for every vector. As half of all ranks are kept, a file is a plain
array with one byte per vector. A search adds up, over the query's pivots, how
far the ranks lie apart (the footrule distance), takes the nearest share of each
shard and ranks that by the exact inner product.

Pivots are ``PIVOTS`` vectors chosen by a hash of their id; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.work import stored

PIVOTS = 256
#: How many of its nearest pivots a vector keeps in order; all others share the rank ``KEPT``.
KEPT = 128
SHARD = 8192
#: Of ``n`` vectors, ``RERANKED * n ** GROWTH`` are ranked exactly for a query, so their share falls as tables grow.
RERANKED, GROWTH = 1.2, 0.8
#: Queries that one pass over the index answers.
QUERY_BLOCK = 16_384

FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Pivots:
    """Pivot vectors, and the largest length of any indexed vector.

    The largest inner product is turned into the smallest angle by one more
    component that brings every indexed vector to that length; it is 0 for queries.
    """

    vectors: np.ndarray
    length: float

    def ranks(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """The rank of each pivot for each row of ``x``."""
        seen = x @ self.vectors.T
        if not query:
            seen += np.outer(self._lift(x), self._lift(self.vectors))
        count = len(self.vectors)
        kept = min(KEPT, count)
        order = np.argsort(-seen, axis=1, kind="stable")[:, :kept]
        ranks = np.full((len(x), count), kept, np.uint8)
        np.put_along_axis(ranks, order, np.arange(kept, dtype=np.uint8)[None], axis=1)
        return ranks

    def _lift(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.length**2 - (x * x).sum(axis=1)))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part.

    Left out are rows without id, and vectors that are null, zero, hold a null
    or non-finite component, or differ in size from most. Of rows with the same
    id, the smallest vector counts.
    """
    number = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    finite = (F.col("square") > 0) & (F.col("square") < float("inf"))
    rows = vectors.select("vec_id", "embedding", number.alias("square")).where(finite & F.col("vec_id").isNotNull())
    rows = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    size = rows.agg(F.mode(F.size("embedding"), True).alias("size")).first()["size"]
    return rows.where(F.size("embedding") == F.lit(size))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def choose_pivots(vectors: DataFrame) -> Pivots:
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    length = vectors.agg(F.max(F.sqrt(square)).alias("length")).first()["length"] or 0.0
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    return Pivots(np.array([r.embedding for r in rows], np.float32).reshape(len(rows), len(rows[0].embedding) if rows else 0), length)


def build_index(vectors: DataFrame, pivots: Pivots, count: int) -> DataFrame:
    """Every vector with its pivot ranks, dealt into shards of about ``SHARD`` vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    kind = vectors.schema["embedding"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = shared.value.ranks(matrix(batch.column(1)).astype(np.float32)) if batch.num_rows else np.empty((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in ranks], pa.binary())], ["vec_id", "embedding", "ranks"])

    dealt = vectors.repartition(count // SHARD + 1, "vec_id").sortWithinPartitions("vec_id")
    return dealt.mapInArrow(run, f"vec_id bigint, embedding {kind}, ranks binary")


def footrule(files: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Distance of a query's pivot ranks to those of every vector, over the pivots that the query keeps.

    ``files`` has one row per pivot.
    """
    total = np.zeros(files.shape[1], np.uint16)
    high, low = np.empty_like(files[0]), np.empty_like(files[0])
    for pivot in np.flatnonzero(ranks < ranks.max(initial=1)):
        np.maximum(files[pivot], ranks[pivot], out=high)
        np.minimum(files[pivot], ranks[pivot], out=low)
        high -= low
        total += high
    return total


def _searcher(
    block: tuple[np.ndarray, np.ndarray], pivots: Pivots, share: float, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, asked = block
        ranks = pivots.ranks(asked.astype(np.float32), query=True)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch.column(0).to_numpy(), matrix(batch.column(1))
            files = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), -1).T.copy()
            place, wanted = np.arange(len(ids)), min(len(ids), int(np.ceil(share * len(ids))) + k + 1)
            found = []
            for query, vector, seen in zip(queries, asked, ranks, strict=True):
                # Equal distances go by id, as rows are sorted by it.
                near = np.argpartition(footrule(files, seen).astype(np.int64) * len(ids) + place, wanted - 1)[:wanted]
                near = near[ids[near] != query]
                rough = x[near] @ vector
                if len(near) > k:
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-4 * np.abs(rough).max()]
                exact = (x[near].astype(float) * vector.astype(float)).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query), ids[near][best], exact[best]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of each vector whose id is divisible by ``every``, by largest inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored,
    and so are the rows that ``usable`` leaves out. The result has ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. A
    query never finds itself. With ``k`` vectors or fewer, all are found. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    count, pivots = rows.count(), choose_pivots(rows)
    share = min(1.0, RERANKED * max(1, count) ** (GROWTH - 1))
    index = stored(build_index(rows, pivots, count), "permutation-index")
    queries = rows.where(F.col("vec_id") % every == 0)
    blocks = int(queries.count() // QUERY_BLOCK) + 1
    found = spark.createDataFrame([], FOUND)
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if part.num_rows:
            block = (part["vec_id"].to_numpy(), matrix(part["embedding"].combine_chunks()))
            shared = spark.sparkContext.broadcast((block, pivots))
            found = found.unionByName(index.mapInArrow(lambda b, s=shared: _searcher(*s.value, share, k)(b), FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = stored(found, "neighbours").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
