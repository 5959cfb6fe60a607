"""Exact top-k inner products with pruning by length.

Vectors are scaled and floored to integers, so scores are exact.  Candidates are
dealt into cells and queries into groups of bounded size; every group meets
every cell once.  A cell is searched from its longest vector down.  Queries and
candidates are rotated by singular vectors, which puts most of a product into
the first coordinates.  A candidate is dropped when the partial sum over those,
plus the product of the lengths of the remaining parts (Cauchy-Schwarz), cannot
reach the query's k-th best score so far; a query is done with a cell when the
product of the whole lengths cannot.  What is left of a block of candidates is scored
by one exact product of whole numbers.

The rotation is fitted on a bounded sample; it affects speed only.

Vectors that are null, empty or hold null or non-finite components take no part,
nor do rows without an id.  Shorter vectors count as padded with zeros.  A query
is not compared with rows of its own id.  Rows that repeat a query's id are one
query with it; if their vectors differ, a candidate has its best score with any of
them.  Ties go to the smaller id, repeated candidates compete one by one, empty
tables give an empty result and other columns are ignored.  Scores must stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the rotation is fitted on.
ROTATION_SAMPLE = 5_000
#: Vectors in a cell and queries in a group.
CELL, GROUP = 10_000, 2_000
_STEP = 1_000


def _integers(scale: float):
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = [], []
            for vec_id, values in zip(batch["vec_id"], batch["embedding"]):
                v = np.asarray(values, dtype=float)
                if len(v) and np.isfinite(v).all():
                    ids.append(vec_id)
                    vectors.append(np.floor(v * scale).tobytes())
            yield pd.DataFrame({"vec_id": pd.Series(ids, dtype="int64"), "v": pd.Series(vectors, dtype=object)})

    return convert


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        own = np.frombuffer(v)
        out[i, :len(own)] = own
    return out


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vec_id, score) of every query's k best of ``vectors``, ties to the smaller id.

    Queries with the same id find every candidate once, with its best score.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    head = max(1, rotation.shape[1] // 3)
    turned, q_turned = vectors @ rotation, queries @ rotation
    rest, q_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(q_turned[:, head:], axis=1)
    q_lengths = np.linalg.norm(queries, axis=1)
    slack = 1e-9 * (1 + q_lengths * lengths.max(initial=0))  # rounding of the bounds
    floor = np.full(len(queries), -np.inf)
    found = np.empty((3, 0))
    for at in range(0, len(ids), _STEP):
        live = np.flatnonzero(q_lengths * lengths[at] + slack >= floor)
        if not len(live):
            break
        part = slice(at, at + _STEP)
        bound = q_turned[live, :head] @ turned[part, :head].T
        bound += q_rest[live, None] * rest[None, part]
        near = (bound + slack[live, None] >= floor[live, None]) & (query_ids[live, None] != ids[None, part])
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        # One exact product of all that is left; the k-th score of a block bounds the k-th of all.
        live, near = live[rows], near[np.ix_(rows, columns)]
        score = np.where(near, queries[live] @ vectors[at + columns].T, -np.inf)
        if len(columns) >= k:
            floor[live] = np.maximum(floor[live], np.partition(score, -k, axis=1)[:, -k])
        i, j = np.nonzero(near & (score >= floor[live, None]))
        found = np.concatenate([found, [live[i], at + columns[j], score[i, j]]], axis=1)
        found = found[:, found[2] >= floor[found[0].astype(int)]]
        found = found[:, np.lexsort((ids[found[1].astype(int)], -found[2], found[0]))]
        query = found[0].astype(int)
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        floor[query[rank == k - 1]] = found[2][rank == k - 1]
        found = found[:, rank < k]
    found = found[:, np.lexsort((-found[2], found[1], query_ids[found[0].astype(int)]))]
    query = query_ids[found[0].astype(int)]
    found = found[:, np.append(True, (query[1:] != query[:-1]) | (found[1][1:] != found[1][:-1]))[:len(query)]]
    return query_ids[found[0].astype(int)], ids[found[1].astype(int)], found[2].astype(np.int64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for every row where ``is_query``."""
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                           & ~F.exists("embedding", lambda x: x.isNull()))
    rows = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").mapInPandas(
        _integers(scale), "vec_id bigint, v binary")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("v")).alias("bytes"),
                    F.count_if(is_query).alias("queries")).first()
    width, cells, groups = (size["bytes"] or 8) // 8, 1 + size["n"] // CELL, 1 + size["queries"] // GROUP
    sample = rows.limit(ROTATION_SAMPLE).toPandas()["v"]
    rotation = np.linalg.svd(_matrix(sample, width), full_matrices=True)[2].T if len(sample) >= 1 else np.eye(width)

    def search(key: tuple, queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        out = best_in_cell(queries["vec_id"].to_numpy(), _matrix(queries["v"], width),
                           cell["vec_id"].to_numpy(), _matrix(cell["v"], width), rotation, k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), out)))

    # All vectors of one query id meet a cell together.
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    queries = rows.where(is_query).distinct().select("*", group.alias("g"), F.explode(
        F.sequence(F.lit(0), F.lit(cells - 1))).alias("c"))
    candidates = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("c"))
    best = queries.groupBy("g", "c").cogroup(candidates.groupBy("g", "c")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
