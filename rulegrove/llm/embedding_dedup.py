"""Near-duplicate vectors by cosine, compared in blocks of similar vectors.

Spherical k-means on a bounded sample places the cells' centres, and every vector
belongs to the cell of its nearest centre.  Each cell is stored as blocks of vectors.
Two blocks meet unless their directions and widths rule out a near pair, and are
then compared by a matrix product.  A vector is stored once however many others it
meets; only counts and a few links per vector leave a pair of blocks, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded, hash_bucket, unit_hash
from rulegrove.llm.components import connected_components
from rulegrove.llm.vectors import matrix, pack_vectors

# Vectors to a cell on average, most cells, and vectors that place each centre.
CELL_ROWS, MOST_CELLS, SAMPLE_PER_CELL = 1024, 2048, 32
# Most vectors of a block, and components in all of them; long vectors make smaller blocks.
BLOCK_ROWS, BLOCK_COMPONENTS = 1024, 1 << 18
# Blocks that a task holds at once, and groups of blocks that small inputs are spread over.
BLOCKS_AT_ONCE, SPREAD = 64, 12
# Similarities to centres that are held at once.
PRODUCTS_AT_ONCE = 1 << 22
# Room for rounding when angles are compared.
ROUNDING = 1e-5
BLOCK = "dim int, block long, middle array<double>, width double, ids binary, copies binary, packed binary"
ADDED = ("n_links", "component_id", "kept")


def unit_rows(x: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in double precision."""
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(float)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def find_near_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id",
                      vector_column: str = "embedding", seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``.

    Returns every row of ``vectors`` with ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id that links lead to, the row's own
    included) and ``kept`` (true for one row's id of each component).  All
    pairs at or above the limit are linked, and no others.

    Vectors that are null, zero, or hold null or non-finite components link
    with nothing, nor do those without an id; vectors of different dimensions
    don't link.  Equal vectors are compared once and linked with each other.
    Input columns named like an added one are replaced.
    """
    spark = vectors.sparkSession
    shielded = Shielded(vectors)
    # Single precision is stored as such, which takes half the room.
    kind = np.float32 if vectors.schema[vector_column].dataType == ArrayType(FloatType()) else np.float64
    packed = (pack_vectors(vectors, id_column, vector_column, lambda x: x.astype(kind) if x.any() else None)
              .drop("length").withColumn("key", F.unhex(F.md5("packed"))))
    with temporary_cuts(spark):
        distinct = cut_lineage(packed.groupBy("dim", "key").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("packed").alias("packed")))
        centres = {dim: _fit_centres(distinct.where(F.col("dim") == dim), n, kind, seed)
                   for dim, n in distinct.groupBy("dim").count().collect()}
        placed = _placed(distinct, centres, kind)
        most = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(BLOCK_COMPONENTS / F.col("dim"))))
        sizes = cut_lineage(placed.groupBy("dim", "cell").agg(F.count("*").alias("n"))
                            .select("dim", "cell", F.ceil(F.col("n") / most).alias("parts")))
        blocks = cut_lineage(placed.join(F.broadcast(sizes), ["dim", "cell"])
                             .groupBy("dim", "cell", hash_bucket(seed, F.col("parts"), F.col("key")).alias("part"))
                             .applyInPandas(_block(kind), BLOCK))
        n_blocks = sizes.agg(F.sum("parts")).first()[0] or 1
        found = cut_lineage(_pairs_of_blocks(blocks, n_blocks, least_cosine).mapInPandas(
            _compare(least_cosine, kind), "id long, links long, linked_to long"))
        components = connected_components(found.select("id", "linked_to"))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = (distinct.select("key", "id", "copies").join(links, "id", "left")
                  .join(components.withColumnRenamed("node", "id"), "id", "left")
                  .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "id").alias("component_id")))
        # Rows with one id and different vectors keep their own results; equal ones share theirs.
        judged = cut_lineage(packed.select("id", "key").join(groups, "key").drop("key")
                             .groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")),
                             keep=True)
    key = shielded[id_column]
    component = F.coalesce("component_id", key.cast("long"))
    return (shielded.frame.join(judged, key.cast("long") == F.col("id"), "left")
            .select(*shielded.own(ADDED), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == key, F.lit(True)).alias("kept")))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centre."""
    step = max(1, PRODUCTS_AT_ONCE // len(centres))
    return np.concatenate([np.argmax(x[i:i + step] @ centres.T, axis=1) for i in range(0, len(x), step)])


def _fit_centres(distinct: DataFrame, n: int, kind: type, seed: int) -> np.ndarray:
    """Spherical k-means on at most MOST_CELLS times SAMPLE_PER_CELL of ``n`` vectors."""
    n_cells = min(MOST_CELLS, -(-n // CELL_ROWS))
    rows = distinct.orderBy(unit_hash(seed, F.col("id")), "id").limit(n_cells * SAMPLE_PER_CELL).select("packed").toPandas()
    x = unit_rows(matrix(rows["packed"], kind))
    centres = x[:n_cells].copy()
    for _ in range(8):
        nearest = _nearest(x, centres)
        for cell in np.unique(nearest):
            middle = x[nearest == cell].sum(axis=0)
            if np.any(middle):
                centres[cell] = middle / np.linalg.norm(middle)
    return centres


def _placed(distinct: DataFrame, centres: dict[int, np.ndarray], kind: type) -> DataFrame:
    """Every vector with the ``cell`` of its nearest centre."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                yield rows.assign(cell=_nearest(unit_rows(matrix(rows["packed"], kind)), shared.value[dim]))

    return distinct.mapInPandas(place, "dim int, key binary, id long, copies long, packed binary, cell long")


def _block(kind: type):
    """One row for all vectors of a part of a cell, with their mean direction and the widest angle to it."""
    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = unit_rows(matrix(rows["packed"], kind))
        middle = x.sum(axis=0)
        middle = middle / np.linalg.norm(middle) if np.any(middle) else x[0]
        return pd.DataFrame({
            "dim": [key[0]], "block": [key[1] << 32 | key[2]], "middle": [middle],
            "width": [np.arccos(np.clip((x @ middle).min(), -1, 1))], "ids": [rows["id"].to_numpy().tobytes()],
            "copies": [rows["copies"].to_numpy().tobytes()], "packed": [b"".join(rows["packed"])]})
    return block


def _pairs_of_blocks(blocks: DataFrame, n_blocks: int, least_cosine: float) -> DataFrame:
    """Each pair of blocks that may hold a near pair, and each block with itself."""
    groups = max(-(-n_blocks // BLOCKS_AT_ONCE), min(SPREAD, -(-n_blocks // 4)))
    dealt = blocks.repartition(groups)
    low, high = (dealt.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("low", "high"))

    def angle(a: Column, b: Column) -> Column:
        product = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product)))

    widest = F.col("low_width") + F.col("high_width") + float(np.arccos(np.clip(least_cosine, -1, 1))) + ROUNDING
    # As a range, since joining by equal dimensions would send all blocks to one task.
    same_dim = F.col("low_dim").between(F.col("high_dim"), F.col("high_dim"))
    return low.join(high.hint("shuffle_replicate_nl"), same_dim & (F.col("low_block") <= F.col("high_block"))
                    & (angle(F.col("low_middle"), F.col("high_middle")) <= widest))


def _compare(least_cosine: float, kind: type):
    """Links between two blocks, or within one."""
    def links(pair) -> pd.DataFrame:
        dim, same = pair.low_dim, pair.low_block == pair.high_block
        x, y = (unit_rows(np.frombuffer(v, kind).reshape(-1, dim)) for v in (pair.low_packed, pair.high_packed))
        rows, columns, linked = near_pairs(x, y, least_cosine)
        ids, copies = ([np.frombuffer(v, np.int64)[some] for v, some in ((a, rows), (b, columns))]
                       for a, b in ((pair.low_ids, pair.high_ids), (pair.low_copies, pair.high_copies)))
        if same:
            # Every vector is near itself, so rows and columns are the same.
            np.fill_diagonal(linked, False)
            ids, copies = ids[0], copies[0]
        else:
            n, ids, copies = len(rows), np.concatenate(ids), np.concatenate(copies)
            both = np.zeros((len(ids), len(ids)), bool)
            both[:n, n:], both[n:, :n] = linked, linked.T
            linked = both
        some = np.flatnonzero(linked.any(axis=1))
        linked, ids = linked[np.ix_(some, some)], ids[some]
        return pd.DataFrame({"id": ids, "links": linked @ copies[some], "linked_to": smallest_reachable(linked, ids)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield links(pair)
    return compare


def near_pairs(x: np.ndarray, y: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x`` and of ``y`` that may have near ones in the other, and which of them are near.

    A product in single precision finds the rows; what counts is the one in double precision.
    """
    room = (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
    near = x.astype(np.float32) @ y.astype(np.float32).T >= least_cosine - room
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    return rows, columns, x[rows] @ y[columns].T >= least_cosine


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric matrix of links can reach."""
    reached = ids.copy()
    for start in np.argsort(ids):
        if reached[start] != ids[start]:
            continue
        seen = np.zeros(len(ids), bool)
        fresh = np.array([start])
        seen[start] = True
        while len(fresh):
            found = linked[fresh].any(axis=0) & ~seen
            seen |= found
            fresh = np.flatnonzero(found)
        reached[seen] = ids[start]
    return reached
