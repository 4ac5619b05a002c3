"""Exact search for the vectors with the largest inner products.

Candidates are grouped into buckets of similar length.  A query skips every
bucket whose longest vector can't reach the score that it has already; within
a bucket that score is a threshold on the cosine.  A high threshold prunes by
a few coordinates and the length of the rest, a low one by length alone, and
what remains is verified by full products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import hash_bucket
from rulegrove.llm.vectors import matrix, pack_vectors

# Vectors in a bucket, queries in a block, and buckets that one task holds at once.
BUCKET_ROWS, QUERY_ROWS, BUCKETS_AT_ONCE = 4096, 2048, 8
# The longest vectors give every query a first threshold.
SEEDS = 2048
# Local cosine threshold from which coordinates prune better than length.
HIGH_COSINE = 0.5
# Products of whole numbers up to here are exact in double precision.
EXACT = float(1 << 53)
# Scores are held to this range; larger components count as LARGEST.
LONG, LARGEST = np.iinfo(np.int64), 1e150
# Pairs whose products are worked out at once beyond double precision.
PAIRS_AT_ONCE = 1 << 16
SCORES = "query_id long, vec_id long, score long"


def whole_numbers(scale: int):
    """Components times ``scale``, rounded down."""
    def change(x: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(np.floor(scale * x), -LARGEST, LARGEST)
    return change


def top_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors of other ids.

    Components are multiplied by ``scale`` and rounded down first, so scores
    are whole numbers and ties exact; they go to the smaller id.  ``is_query``
    is a condition on the column ``id``.  Returns (query_id, rank from 1,
    vec_id, score), fewer than ``k`` rows where there are fewer candidates.

    Null ids or vectors, and null or non-finite components, take no part;
    vectors of another dimension aren't compared; repeated rows count once.
    Scores are exact; those beyond the range of a long count as its nearest end.
    """
    spark = vectors.sparkSession
    with temporary_cuts(spark):
        packed = cut_lineage(pack_vectors(vectors, id_column, vector_column, whole_numbers(scale))
                             .dropDuplicates(["id", "packed"]))
        seeds = packed.orderBy(F.desc("length"), "id").limit(SEEDS).toPandas()
        n_queries = packed.where(is_query).count()
        n_blocks = max(1, -(-n_queries // QUERY_ROWS))
        queries = cut_lineage(
            packed.where(is_query).groupBy("dim", hash_bucket(3, n_blocks, F.col("id")).alias("block"))
            .applyInPandas(_first_thresholds(seeds, k),
                           "block long, dim int, id binary, packed binary, length binary, least binary, reach double"))
        sizes = packed.groupBy("dim", _length_class()).agg(F.count("*").alias("n"))
        buckets = cut_lineage(
            packed.withColumn("class", _length_class()).join(sizes, ["dim", "class"])
            .groupBy("dim", "class", hash_bucket(5, F.ceil(F.col("n") / BUCKET_ROWS), F.col("id")).alias("part"))
            .applyInPandas(_bucket, "dim int, bucket long, longest double, id binary, packed binary, length binary"))
        slices = max(1, -(-buckets.count() // BUCKETS_AT_ONCE))
        # Every block of queries meets every bucket that could still hold a better vector.
        near = (buckets.withColumn("slice", F.pmod("bucket", F.lit(slices)))
                .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
                .join(queries.select("block", "dim", "reach"), ["block", "dim"]).where("longest >= reach").drop("reach"))
        asked = queries.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        keys = ["block", "dim", "slice"]
        found = cut_lineage(asked.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInPandas(_search(k), SCORES), keep=True)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _length_class():
    """Vectors in one class differ in length by less than a tenth."""
    return F.floor(F.log(F.greatest("length", F.lit(1e-9))) * 10).alias("class")


def _first_thresholds(seeds: pd.DataFrame, k: int):
    """Pack a block of queries with the k-th best score that each has among the seeds."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        q, length = matrix(rows["packed"]), rows["length"].to_numpy()
        ids, same = rows["id"].to_numpy(), seeds[seeds["dim"] == key[0]]
        least = np.full(len(q), -np.inf)
        if len(same) > k:
            scores = q @ matrix(same["packed"]).T - _error(q.shape[1], length, same["length"].to_numpy())
            scores[ids[:, None] == same["id"].to_numpy()[None, :]] = -np.inf
            # A seed may be stored twice under one id: only different ids count.
            if same["id"].is_unique:
                # All scores beyond a long are ties.
                least = np.minimum(np.partition(scores, -k, axis=1)[:, -k], np.nextafter(2.0 ** 63, 0))
        reach = np.where(length > 0, least / np.maximum(length, 1e-9), np.where(least > 0, np.inf, -np.inf)).min()
        return pd.DataFrame([(key[1], key[0], ids.tobytes(), q.tobytes(), length.tobytes(), least.tobytes(),
                              float(reach) * (1 - 1e-9) if reach > 0 else -1.0)],
                            columns=["block", "dim", "id", "packed", "length", "least", "reach"])
    return pack


def _bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pack a bucket, the longest vectors first."""
    rows = rows.sort_values(["length", "id"], ascending=[False, True])
    return pd.DataFrame([(key[0], int(rows["id"].min()), float(rows["length"].max()), rows["id"].to_numpy().tobytes(),
                          b"".join(rows["packed"]), rows["length"].to_numpy().tobytes())],
                        columns=["dim", "bucket", "longest", "id", "packed", "length"])


def _search(k: int):
    def search(queries: pd.DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
        found = [_search_block(q, buckets, k) for q in queries.itertuples()]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    return search


def _search_block(block, buckets: pd.DataFrame, k: int) -> pd.DataFrame:
    ids, length = np.frombuffer(block.id, np.int64), np.frombuffer(block.length)
    q, least = np.frombuffer(block.packed).reshape(len(ids), -1), np.frombuffer(block.least).copy()
    best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    for b in buckets.sort_values("longest", ascending=False).itertuples():
        active = np.flatnonzero(length * b.longest * (1 + 1e-9) >= least)
        if not len(active):
            continue
        vec_ids, lengths = np.frombuffer(b.id, np.int64), np.frombuffer(b.length)
        c = np.frombuffer(b.packed).reshape(len(vec_ids), -1)
        row, col, score = _pairs_above(q[active], length[active], least[active], c, lengths)
        other = ids[active][row] != vec_ids[col]
        fresh = pd.DataFrame({"query_id": ids[active][row][other], "vec_id": vec_ids[col][other],
                              "score": score[other]})
        best = (pd.concat([best, fresh]).drop_duplicates().sort_values(["query_id", "score", "vec_id"],
                                                                      ascending=[True, False, True])
                .groupby("query_id", sort=False).head(k))
        full = best.groupby("query_id")["score"].agg(["size", "min"])
        full = full[full["size"] == k]["min"].astype(float)
        # A long may have been rounded up.
        full = full.where(full.abs() < EXACT, np.nextafter(full, -np.inf))
        least = np.maximum(least, full.reindex(ids).fillna(-np.inf).to_numpy())
    return best


def _error(dim: int, length: np.ndarray, lengths: np.ndarray) -> np.ndarray | float:
    """How far products in double precision may be off, for every pair of vectors of these lengths."""
    if not len(length) or not len(lengths) or length.max() * lengths.max() < EXACT / 2:
        return 0.0
    reach = np.outer(length, lengths)
    return np.where(reach < EXACT / 2, 0.0, reach * dim * 2.0 ** -51)


def _pairs_above(q: np.ndarray, length: np.ndarray, least: np.ndarray, c: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (query, candidate, product) whose product may reach the query's threshold."""
    cosine = least / np.maximum(length * lengths[0], 1e-9)
    # Candidates are sorted by length: none after the last that any query can use.
    n = int(np.count_nonzero(lengths * (1 + 1e-9) >= np.min(least / np.maximum(length, 1e-9))))
    c, lengths = c[:n], lengths[:n]
    error = _error(q.shape[1], length, lengths)
    if np.median(cosine) < HIGH_COSINE:
        scores = q @ c.T
        row, col = np.nonzero(scores + error >= least[:, None])
        score = scores[row, col]
    else:
        # The coordinates in which these queries are largest, and bounds for the others.
        order = np.argsort(-np.square(q).sum(axis=0))
        first, rest = order[: max(1, len(order) // 4)], order[max(1, len(order) // 4):]
        bound = q[:, first] @ c[:, first].T + np.outer(np.linalg.norm(q[:, rest], axis=1), np.linalg.norm(c[:, rest], axis=1))
        row, col = np.nonzero(bound * (1 + 1e-9) + error + 1e-6 >= least[:, None])
        score = np.einsum("ij,ij->i", q[row], c[col])
    if np.ndim(error):
        return row, col, _exact_products(q, c, row, col, score, error[row, col])
    keep = score >= least[row]
    return row[keep], col[keep], score[keep].astype(np.int64)


def _exact_products(q: np.ndarray, c: np.ndarray, row: np.ndarray, col: np.ndarray,
                    score: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Products of the pairs as whole numbers, from their values in double precision."""
    top = 2.0 ** 63
    exact = np.where(score > 0, LONG.max, LONG.min)
    exact[error == 0] = score[error == 0]
    small = [np.abs(x).max(axis=1, initial=0) < top for x in (q, c)]
    fits = small[0][row] & small[1][col] & (np.abs(score) + error < top)
    whole = np.flatnonzero(fits & (error > 0))
    for i in np.split(whole, range(PAIRS_AT_ONCE, len(whole), PAIRS_AT_ONCE)):
        # Whole numbers wrap around at 2**64, so a sum that fits is right whatever its parts.
        exact[i] = np.einsum("ij,ij->i", q[row[i]].astype(np.int64), c[col[i]].astype(np.int64))
    for i in np.flatnonzero(~fits & (error > 0) & (np.abs(score) - error < top)):
        product = sum(int(x) * int(y) for x, y in zip(q[row[i]], c[col[i]]))
        exact[i] = min(max(product, LONG.min), LONG.max)
    return exact
