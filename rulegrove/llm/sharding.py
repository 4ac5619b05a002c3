"""A uniform shuffle of a table into shards of exact sizes.

The input's partitions are its blocks.  A random communication matrix says how
many rows go from each block to each shard: its row sums are the blocks' sizes,
its column sums the shards' sizes, and it has the distribution that a uniform
shuffle of all rows would give (multivariate hypergeometric).  Blocks are
permuted where they lie and dealt out by their row of the matrix; the rows are
then exchanged once, and the shards permuted again, a few thousand rows at a
time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded, hash_bucket, unit_hash

# Rows of a shard that are put in order together, on average.
CELL_ROWS = 4096
# monotonically_increasing_id() holds the partition above this bit, the place in it below.
PLACE_BITS = 33
ADDED = ("shard", "slot")


def shuffle_into_shards(df: DataFrame, n_shards: int, key: str, seed: int = 29) -> DataFrame:
    """Deal the rows of ``df`` into ``n_shards`` shards whose sizes differ by one at most.

    Returns the input's columns with ``shard`` (from 0) and ``slot``, the row's
    place in its shard (from 0, without gaps).  Every assignment of rows to
    slots is equally likely over the seeds; the same table, seed and key give
    the same result.  ``key`` names a column that tells most rows apart; rows
    that share it or have none are dealt like others, and equal rows are
    interchangeable.  No rows give no rows.  Input columns named ``shard`` or
    ``slot`` are replaced.

    The input is read several times and must fall into the same partitions
    each time, as tables do; write the result of joins or aggregations first.
    A partition that has grown in between ends the job.
    """
    shielded = Shielded(df)
    spark = df.sparkSession
    # Equal rows lie side by side, so their order doesn't matter.
    everything = F.xxhash64(*[F.col(c) for c in shielded.frame.columns])
    permuted = (shielded.frame.withColumn("u", unit_hash(seed + 1, shielded[key])).withColumn("row_hash", everything)
                .sortWithinPartitions("u", "row_hash").withColumn("place", F.monotonically_increasing_id())
                .withColumn("block", F.shiftright("place", PLACE_BITS)))
    with temporary_cuts(spark):
        sizes = cut_lineage(shielded.frame.groupBy(F.spark_partition_id().cast("long").alias("block"))
                            .agg(F.count("*").alias("n_rows")))
        n_rows, n_blocks = sizes.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.max("block"), F.lit(0)) + 1).first()
        matrix = cut_lineage(communication_matrix(sizes, n_blocks, shard_sizes(n_rows, n_shards), seed), keep=True)
        n_cells = -(-n_rows // (n_shards * CELL_ROWS))
        dealt = (permuted.join(matrix, "block")
                 .withColumn("shard", _shard_of(F.col("place").bitwiseAND((1 << PLACE_BITS) - 1) + 1, "to_shards"))
                 .withColumn("cell", hash_bucket(seed + 2, max(n_cells, 1), F.col("place"))))
        # The rows of a shard's earlier cells come first.
        before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        starts = cut_lineage(
            dealt.groupBy("shard", "cell").agg(F.count("*").alias("cell_rows"))
            .withColumn("start", F.coalesce(F.sum("cell_rows").over(before), F.lit(0))).drop("cell_rows"), keep=True)
    again = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "place"))
    return (dealt.select(*shielded.frame.columns, "place", "shard", "cell")
            .withColumn("in_cell", F.row_number().over(again)).join(starts, ["shard", "cell"])
            .select(*shielded.own(ADDED), F.col("shard").cast("int").alias("shard"),
                    (F.col("start") + F.col("in_cell") - 1).alias("slot")))


def shard_sizes(n_rows: int, n_shards: int) -> list[int]:
    return [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]


def communication_matrix(sizes: DataFrame, n_blocks: int, shards: list[int], seed: int) -> DataFrame:
    """How many rows each block sends to each shard: (block, to_shards array).

    The shards' sizes are first divided among groups of blocks, then each
    group's share among its blocks, so the groups are drawn in parallel and
    no array has more entries than the square root of the number of blocks.
    """
    fan_out = math.isqrt(n_blocks) + 1
    grouped = (sizes.groupBy(F.floor(F.col("block") / fan_out).alias("of_group")).agg(
        F.sum("n_rows").alias("n_rows"), F.sort_array(F.collect_list(F.struct("block", "n_rows"))).alias("blocks")))
    whole = F.array(*[F.lit(n).cast("long") for n in shards])
    shares = (
        grouped.groupBy().agg(F.sort_array(F.collect_list(F.struct("of_group", "n_rows"))).alias("groups"))
        .withColumn("dealt", deal_out(F.transform("groups", lambda g: g["n_rows"]), whole, F.lit(seed)))
        .select(F.explode(F.arrays_zip("groups", "dealt")).alias("x"))
        .select(F.col("x.groups.of_group").alias("of_group"), F.col("x.dealt").alias("share")))
    groups = grouped.join(shares, "of_group")
    return (
        groups.withColumn("dealt", deal_out(F.transform("blocks", lambda b: b["n_rows"]), F.col("share"),
                                            F.col("of_group") + seed + 1))
        .select(F.explode(F.arrays_zip("blocks", "dealt")).alias("x"))
        .select(F.col("x.blocks.block").alias("block"), F.col("x.dealt").alias("to_shards")))


def deal_out(sizes: Column, room: Column, seed: Column) -> Column:
    """Divide the room in every shard among parts of the given sizes, at random.

    Part by part and shard by shard, the number of rows is a hypergeometric
    draw given all earlier ones.  ``sizes`` adds up to the sum of ``room``.
    """
    def one_part(state: Column, part: Column) -> Column:
        left = state["left"]
        start = F.struct(part["size"].alias("due"), F.aggregate(left, F.lit(0).cast("long"), lambda a, x: a + x)
                         .alias("rows"), F.array().cast("array<bigint>").alias("counts"))

        def one_shard(s: Column, shard: Column) -> Column:
            space = F.element_at(left, (shard + 1).cast("int"))
            taken = hypergeometric(s["rows"], space, s["due"], unit_hash(101, seed, part["nth"], shard))
            return F.transform(F.array(taken), lambda t: F.struct(
                (s["due"] - t).alias("due"), (s["rows"] - space).alias("rows"),
                F.concat(s["counts"], F.array(t)).alias("counts")))[0]

        counts = F.aggregate(F.sequence(F.lit(0), F.size(left) - 1), start, one_shard, lambda s: s["counts"])
        return F.transform(F.array(counts), lambda c: F.struct(
            F.zip_with(left, c, lambda a, b: a - b).alias("left"),
            F.concat(state["dealt"], F.array(c)).alias("dealt")))[0]

    parts = F.transform(sizes, lambda size, nth: F.struct(size.alias("size"), nth.alias("nth")))
    nothing = F.struct(room.alias("left"), F.array().cast("array<array<bigint>>").alias("dealt"))
    return F.aggregate(parts, nothing, one_part, lambda s: s["dealt"])


def hypergeometric(rows: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """The number of ``marked`` rows among ``drawn`` of ``rows``, by inversion of ``u`` in [0, 1).

    Probabilities are taken relative to the mode's and summed outwards until
    they vanish, more than ten standard deviations away.
    """
    n, k, d = (x.cast("double") for x in (rows, marked, drawn))
    mode = F.floor((d + 1) * (k + 1) / (n + 2)).cast("double")
    deviation = F.sqrt(d * (k / F.greatest(n, F.lit(1.0))) * F.greatest(1 - d / F.greatest(n, F.lit(1.0)), F.lit(0.0)))
    reach = F.sequence(F.lit(1), (F.ceil(deviation * 12) + 25).cast("int"))

    def walk(up: bool, until: Column) -> Column:
        """Weight summed in one direction, and where the sum first exceeds ``until``."""
        def step(s: Column, i: Column) -> Column:
            x = mode + i - 1 if up else mode - i + 1
            ratio = ((k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1)) if up
                     else x * (n - k - d + x) / ((k - x + 1) * (d - x + 1)))
            p = s["p"] * F.greatest(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0))
            return F.struct(p.alias("p"), (s["total"] + p).alias("total"),
                            F.when((s["at"] == 0) & (s["total"] + p > until), i).otherwise(s["at"]).alias("at"))
        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("total"), F.lit(0).alias("at"))
        return F.aggregate(reach, start, step)

    never = F.lit(float("inf"))
    above, below = walk(True, never)["total"], walk(False, never)["total"]
    return F.transform(F.array(F.struct(above.alias("above"), (u * (1 + above + below)).alias("aim"))), lambda s: (
        F.when(s["aim"] < 1, mode)
        .when(s["aim"] < 1 + s["above"], mode + walk(True, s["aim"] - 1)["at"])
        .otherwise(mode - walk(False, s["aim"] - 1 - s["above"])["at"])).cast("long"))[0]


def _shard_of(nth: Column, to_shards: str) -> Column:
    """The shard of a block's nth row (from 1): the first whose rows, with those of earlier shards, reach it."""
    def step(s: Column, rows: Column) -> Column:
        return F.struct((s["left"] - rows).alias("left"),
                        (s["shard"] + (s["left"] > rows).cast("int")).alias("shard"))
    start = F.struct(nth.cast("long").alias("left"), F.lit(0).alias("shard"))
    shard = F.aggregate(to_shards, start, step, lambda s: s["shard"])
    return F.when(shard < F.size(to_shards), shard).otherwise(F.raise_error(F.lit(
        "the input fell into other partitions than before: write it to a table first")).cast("int"))
