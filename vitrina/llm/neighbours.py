"""Nearest vectors by inner product.

Rows and queries are dealt into blocks of bounded size.  Every block of queries
meets every block of rows in a task of its own, which passes on the best few of
each query; those are merged at the end.  The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _usable(vector: Column) -> Column:
    """Neither null, empty nor all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``is_query`` picks the queries among the rows; a row is no candidate for
    itself.  Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller identifier.  Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows with a null identifier.
    Vectors are compared with those of equal length only.  Repeated rows count
    once.  With fewer candidates than ``k``, all are returned.
    """
    rows = (vectors.filter(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
            .select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(vector_col).alias("dims"))
            .dropDuplicates(["vec_id", "vector"]))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = (max(1, math.ceil(n / block_rows)) for n in (n_rows, n_queries))
    place = F.xxhash64("vec_id")
    numbered = {"row_block": row_blocks, "query_block": query_blocks}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row's own block, with every block of the other side."""
        return (df.withColumn(own, F.pmod(place, F.lit(numbered[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(numbered[other] - 1).cast("long")))))

    cell = ["dims", "row_block", "query_block"]
    keep = [*cell, "vec_id", "vector"]
    left = dealt(rows.filter("is_query"), "query_block", "row_block").select(*keep)
    right = dealt(rows, "row_block", "query_block").select(*keep)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            wanted, ids = (t.column("vec_id").to_numpy() for t in (queries, candidates))
            q, x = (_matrix(t.column("vector"), t.num_rows) for t in (queries, candidates))
            for start in range(0, len(q), 256):
                rough = q[start:start + 256] @ x.T
                for query_id, vector, near in zip(wanted[start:], q[start:], rough):
                    near[ids == query_id] = -np.inf
                    kth = np.partition(near, -k)[-k] if k < len(near) else -np.inf
                    # Summed anew row by row: equal vectors then tie exactly.
                    close = np.flatnonzero((near >= kth - 1e-9 * (1 + abs(kth))) & (near > -np.inf)) \
                        if np.isfinite(kth) else np.flatnonzero(near > -np.inf)
                    scores = (x[close] * vector).sum(axis=1)
                    top = _best(ids[close], scores, k)
                    found["query_id"].append(np.full(len(top), query_id))
                    found["vec_id"].append(ids[close][top])
                    found["score"].append(scores[top])
        flat = {name: np.concatenate(v) if v else [] for name, v in found.items()}
        return pa.table({"query_id": pa.array(flat["query_id"], pa.int64()), "vec_id": pa.array(flat["vec_id"], pa.int64()),
                         "score": pa.array(flat["score"], pa.float64())})

    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
