"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are dealt into groups, and a group is cut into blocks of neighbouring ids. A block keeps
the greatest and least value of each dimension; weighted by a query they sum to a bound on
every score in the block. Each query visits its blocks in the order of their bounds and stops
at the first bound below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 256
GROUP_VECTORS, GROUP_QUERIES = 8192, 4096
_MOST = (1 << 63) - 1


def scaled(vectors: DataFrame, scale: int = 64, others: Sequence[str] = ()) -> DataFrame:
    """vec_id, ``others`` and ``code``: each component times ``scale``, rounded down. Rows with nulls or non-finite values are left out."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            flat = lists.flatten()
            values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(np.isfinite(values)))
            bounds = np.append(0, np.cumsum(sizes))
            whole = (ends[bounds[1:]] - ends[bounds[:-1]] == sizes) & (sizes > 0)
            with np.errstate(invalid="ignore", over="ignore"):
                coded = np.nan_to_num(np.floor(values * scale))
            yield pa.record_batch({name: batch[name].filter(pa.array(whole)) for name in ("vec_id", *others)}
                                  | {"code": [coded[a:b].tobytes() for a, b, w in zip(bounds, bounds[1:], whole) if w]})

    kept = vectors.select(F.col("vec_id").cast("long"), *others, F.col("embedding").cast("array<double>").alias("vector"))
    schema = T.StructType([*kept.drop("vector").schema, T.StructField("code", T.BinaryType())])
    return kept.where("vec_id is not null and vector is not null").mapInArrow(code, schema)


def matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(code, dtype=np.float64) for code in codes.to_pylist()]
    out = np.zeros((len(rows), width))
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products of rows of whole numbers; one beyond 64 bits becomes the nearest number within them."""
    with np.errstate(over="ignore"):
        reach = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    if reach < 1 << 52:
        return (queries @ vectors.T).astype(np.int64)
    if reach < 1 << 62 and max(np.abs(queries).max(), np.abs(vectors).max()) < 1 << 62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    whole = [np.array([int(x) for x in part.ravel()], dtype=object).reshape(part.shape) for part in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -_MOST, _MOST).astype(np.int64)


def block_bounds(queries: np.ndarray, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each query and block a number that no score in the block exceeds, rounding included."""
    greatest, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    with np.errstate(over="ignore", invalid="ignore"):
        bounds = np.maximum(queries, 0) @ greatest.T + np.minimum(queries, 0) @ least.T
        slack = np.abs(queries) @ np.maximum(np.abs(greatest), np.abs(least)).T * (queries.shape[1] * 2.0 ** -51)
        return np.nan_to_num(bounds + slack, nan=np.inf, posinf=np.inf)


def search_blocks(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's ``k`` best; ``own`` is the query's own vector, or -1.

    Equal scores fall to the vector that comes first.
    """
    starts = np.arange(0, len(vectors), BLOCK_ROWS)
    bounds = block_bounds(queries, vectors, starts)
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = -_MOST - 1
    best, places = np.full((len(queries), k), none), np.full((len(queries), k), len(vectors))
    for turn in range(len(starts)):
        block, worst = order[:, turn], best[:, -1]
        active = np.flatnonzero((worst == none) | (bounds[np.arange(len(queries)), block] >= worst))
        if not len(active):
            break
        active = active[np.argsort(block[active], kind="stable")]
        for part in np.split(active, np.flatnonzero(np.diff(block[active])) + 1):
            at = starts[block[part[0]]]
            scores = inner_products(queries[part], vectors[at:at + BLOCK_ROWS])
            least = worst[part]
            if scores.shape[1] > k:
                least = np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            row, column = np.nonzero((scores >= least[:, None]) & (own[part][:, None] != np.arange(at, at + scores.shape[1])))
            rows = np.append(np.repeat(np.arange(len(part)), k), row)
            values, found = np.append(best[part], scores[row, column]), np.append(places[part], at + column)
            # ~x falls as x rises, for the least number too.
            ranked = np.lexsort((found, ~values, rows))
            first = ranked[np.searchsorted(rows[ranked], np.arange(len(part)))[:, None] + np.arange(k)]
            best[part], places[part] = values[first], found[first]
    row, column = np.nonzero(best != none)
    return row, places[row, column], best[row, column]


def exact_top_k(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """For each vector whose id is divisible by ``every``: its ``k`` nearest others as query_id, rank, vec_id, score.

    The score is the inner product of the scaled, rounded vectors; ties go to the smaller id.
    ``vectors`` needs vec_id and embedding; other columns are ignored. Rows with a null id, a null
    or empty vector, or a null or non-finite component take no part. A vector never finds rows with
    its own id; a repeated id asks once, and is found as often as it occurs. Shorter vectors count
    as ending in zeros. Scores beyond 64 bits count as the nearest number within them.
    """
    coded = scaled(vectors, scale)
    total = vectors.count()
    groups, query_groups = max(1, -(-total // GROUP_VECTORS)), max(1, -(-total // (every * GROUP_QUERIES)))
    every_group = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    dealt = coded.withColumn("a", group(groups)).withColumn("b", every_group(query_groups))
    queries = (coded.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
               .withColumn("b", group(query_groups)).withColumn("a", every_group(groups)))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if not asked.num_rows or not rows.num_rows:
            return empty
        rows = rows.sort_by("vec_id")
        width = max(pc.max(pc.binary_length(table["code"])).as_py() for table in (asked, rows)) // 8
        ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        at = np.searchsorted(ids, query_ids)
        own = np.where(ids[np.minimum(at, len(ids) - 1)] == query_ids, at, -1)
        copies = int(np.unique(ids, return_counts=True)[1].max()) - 1
        query, vector, score = search_blocks(matrix(asked["code"], width), own, matrix(rows["code"], width), k + copies)
        other = query_ids[query] != ids[vector]
        return pa.table({"query_id": query_ids[query][other], "vec_id": ids[vector][other], "score": score[other]})

    found = queries.groupBy("a", "b").cogroup(dealt.groupBy("a", "b")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
