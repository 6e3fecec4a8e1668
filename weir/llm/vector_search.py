"""Exact search for the vectors with the largest inner products.

Vectors are compared as whole numbers, dimension block by dimension block.  After each
block, what a candidate can still gain is at most the product of both remaining lengths;
candidates that cannot reach a query's tenth-best score any more are dropped, and the
survivors are compacted.  Nothing is approximated: every row is a candidate for every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import checkpointed

QUERY_BATCH = 20_000
"""Queries that one scan of the candidates answers, on average; they pass through the driver to every executor, one batch after the other."""
CHUNK = 4_096
"""Candidates compared at once."""


def _columns(values: pa.Array) -> np.ndarray:
    """Vectors of equal length as one row per dimension."""
    width = len(values[0]) if len(values) else 0
    return np.ascontiguousarray(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T)


def _tails(columns: np.ndarray, step: int) -> np.ndarray:
    """Per block boundary, the length of what each vector has beyond it, rounded up."""
    squares = columns.astype(float) ** 2
    return np.stack([np.sqrt(squares[k:].sum(0)) * (1 + 1e-9) for k in range(0, len(columns) + step, step)])


def best_of_chunk(queries: np.ndarray, query_tails: np.ndarray, chunk: np.ndarray, least: np.ndarray, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, candidates, scores) of all candidates that score ``least[query]`` or more.

    ``queries`` and ``chunk`` hold a row per dimension.  Numbers are floats that hold whole
    numbers exactly, or Python-sized integers where floats could not.
    """
    tails = _tails(chunk, step)
    start = queries[:step].T @ chunk[:step]
    reach = start + query_tails[1][:, None] * tails[1][None, :]
    for query in np.flatnonzero((reach >= least[:, None]).any(1)):
        alive = np.flatnonzero(reach[query] >= least[query])
        score = start[query, alive]
        for block in range(1, len(tails) - 1):
            part = slice(block * step, (block + 1) * step)
            score = score + queries[part, query] @ chunk[part][:, alive]
            able = score + query_tails[block + 1, query] * tails[block + 1, alive] >= least[query]
            alive, score = alive[able], score[able]
            if not len(alive):
                break
        if len(alive):
            yield query, alive, score


def _search(candidates: DataFrame, queries: pa.Table, k: int, step: int) -> DataFrame:
    """The k best candidates for every query, stored, so that the queries need not be kept."""
    sent = candidates.sparkSession.sparkContext.broadcast((queries.column("id").to_numpy(), queries.column("vector").combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors = sent.value
        width = len(vectors[0])
        wanted = _columns(vectors)
        most = max(1, int(np.abs(wanted.astype(float)).max()))
        best_scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(query_ids)
        best_ids: list[np.ndarray] = [np.empty(0, np.int64)] * len(query_ids)
        least = np.full(len(query_ids), -np.inf)
        exact = wanted.astype(float)
        query_tails = _tails(exact, step)
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                part = batch.slice(first, CHUNK)
                ids, chunk = part.column("id").to_numpy(), _columns(part.column("vector"))
                large = float(np.abs(chunk.astype(float)).max()) * most * width >= 2**53
                own, other = (wanted.astype(object), chunk.astype(object)) if large else (exact, chunk.astype(float))
                for query, alive, score in best_of_chunk(own, query_tails, other, least, step):
                    alive, score = alive[ids[alive] != query_ids[query]], score[ids[alive] != query_ids[query]]
                    scores = np.concatenate([best_scores[query], score.astype(np.int64)])
                    found = np.concatenate([best_ids[query], ids[alive]])
                    order = np.lexsort([found, -scores])[:k]
                    best_scores[query], best_ids[query] = scores[order], found[order]
                    if len(order) == k:
                        least[query] = scores[order[-1]]
        counts = [len(x) for x in best_ids]
        if sum(counts):
            yield pa.record_batch(
                [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate(best_ids)), pa.array(np.concatenate(best_scores))],
                names=["query_id", "vec_id", "score"],
            )

    found = candidates.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
    best = checkpointed(_ranked(found, k).drop("rank"))
    sent.destroy()
    return best


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024, step: int = 16) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products for each query, ties to the smaller vec_id.

    Queries are the rows whose vec_id is divisible by ``every``; candidates are all rows but
    those with the query's own id.  A component x counts as floor(scale * x).  Vectors that are
    null, empty, or hold a null or non-finite component take no part, nor do rows without a
    vec_id.  Vectors of different lengths are not compared.  Scores must fit 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), F.size("embedding").alias("width")
    )
    asked = checkpointed(vectors.where(F.col("id") % every == 0).dropDuplicates(["id", "vector"]))
    found = None
    for width, count in sorted(map(tuple, asked.groupBy("width").count().collect())):
        batches = -(-count // QUERY_BATCH)
        for batch in range(batches):
            part = asked.where((F.col("width") == width) & (F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
            queries = part.select("id", "vector").toArrow()
            if queries.num_rows:
                best = _search(vectors.where(F.col("width") == width), queries, k, step)
                found = best if found is None else found.union(best)
    if found is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
