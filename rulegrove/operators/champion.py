"""Keeping the best tree so far across batches.

Batches are visited in order.  The first batch's tree becomes champion; at
each later batch the champion is rescored on that batch's test rows and the
batch's own tree replaces it only when its error is strictly lower.

How it runs without visiting batches one by one: both errors at batch b are
over the same test rows, so they compare as wrong counts.  From the table
``wrong[m, b]`` (tree of batch m on the test rows of batch b, m <= b) every
tree's successor is known at once: ``next(m)`` = the first b > m whose own
tree beats tree m on b.  The champions are exactly the chain first ->
next(first) -> ...; the chain is found by pointer jumping (each round doubles
the jump length), so the number of Spark rounds grows with log2(batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.lineage import cut_lineage


def pair_wrong_counts(test_counts: DataFrame, cmap: DataFrame, catalog, group: str = "batch_id"
                      ) -> DataFrame:
    """wrong[m, b] for every tree m and later-or-equal batch b.

    ``test_counts``: group, cell codes, n0, n1 of the test rows.  ``cmap``:
    group, cell codes, prediction.  Both are per-cell tables, so the join is
    (trees x batches x cell codes) at most, independent of the row count.
    """
    codes = [f"c_{f.name}" for f in catalog.features]
    t = test_counts.select(F.col(group).alias("b"), *codes, "n0", "n1")
    m = cmap.select(F.col(group).alias("m"), *codes, "prediction", "is_fallback")
    joined = t.join(m, on=codes).where(F.col("m") <= F.col("b"))
    wrong = F.when(F.col("prediction") == 1, F.col("n0")).otherwise(F.col("n1"))
    return joined.groupBy("m", "b").agg(F.sum(wrong).cast("bigint").alias("n_wrong"))


def champion_chain(pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches on the champion chain.

    ``pairs``: m, b, n_wrong (m <= b).  ``batches``: b, one row per batch in
    play.  Returns b, next_b for the batches whose tree becomes champion.

    Pointer jumping: one small table holds the jump of every batch (2^r
    steps along ``next`` after round r) and the set reached from the first
    batch so far; each round doubles both.  The table has one row per batch
    and is written once per round, so every round's plan starts from a file.
    """
    own = pairs.where(F.col("m") == F.col("b")).select("b", F.col("n_wrong").alias("own_wrong"))
    beats = (pairs.where(F.col("m") < F.col("b")).join(own, "b")
             .where(F.col("own_wrong") < F.col("n_wrong")))
    nxt = beats.groupBy("m").agg(F.min("b").alias("next_b"))
    successors = cut_lineage(batches.select(F.col("b").alias("node"))
                             .join(nxt.withColumnRenamed("m", "node"), "node", "left")
                             .select("node", "next_b"))
    first = successors.agg(F.min("node")).collect()[0][0]
    if first is None:
        return successors.select(F.col("node").alias("b"), "next_b").where(F.lit(False))
    n = successors.count()
    # state: node, jump (2^r steps ahead), reached (on the chain within < 2^r steps)
    state = successors.select("node", F.col("next_b").alias("jump"),
                              (F.col("node") == F.lit(first)).alias("reached"))
    state = cut_lineage(state)
    reached = 1
    for _ in range(max(1, int(n).bit_length())):
        a, c = state.alias("a"), state.alias("c")
        hop = a.join(c, F.col("a.jump") == F.col("c.node"), "left")
        landed = (state.where("reached").select(F.col("jump").alias("node"))
                  .where(F.col("node").isNotNull()).distinct()
                  .withColumn("landed", F.lit(True)))
        nxt_state = (hop.select(F.col("a.node").alias("node"), F.col("c.jump").alias("jump"),
                                F.col("a.reached").alias("reached"))
                     .join(landed, "node", "left")
                     .select("node", "jump",
                             (F.col("reached") | F.coalesce("landed", F.lit(False)))
                             .alias("reached")))
        state = cut_lineage(nxt_state)
        # A round that reaches no new batch means the whole chain is reached.
        now = state.where("reached").count()
        if now == reached:
            break
        reached = now
    return cut_lineage(state.where("reached").select("node").join(successors, "node")
                       .select(F.col("node").alias("b"), "next_b"))


def select_champion(pairs: DataFrame, n_test: DataFrame, initial: int | None = None) -> DataFrame:
    """Per batch: error, champion_error, champion_batch_id, promoted.

    ``n_test``: b, n_test for every batch with test rows.  ``initial`` is the
    champion carried in from earlier batches (its tree must appear in
    ``pairs`` as m); without one the first batch's tree becomes champion.
    The running champion is a running maximum over the batch sequence, whose
    length is the number of batches, not of rows.
    """
    batches = n_test.select("b")
    if initial is not None:
        batches = batches.unionByName(n_test.sparkSession.range(1).select(
            F.lit(initial).cast("bigint").alias("b")))
    chain = champion_chain(pairs, batches)
    own = pairs.where(F.col("m") == F.col("b")).select("b", F.col("n_wrong").alias("own_wrong"))
    per_batch = (n_test.join(own, "b", "left")
                 .join(chain.select("b", F.lit(True).alias("promoted")), "b", "left")
                 .withColumn("promoted", F.coalesce("promoted", F.lit(False))))
    order = Window.orderBy("b")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    start = F.lit(initial).cast("bigint")
    with_champ = per_batch.select(
        "b", "n_test", "own_wrong", "promoted",
        F.coalesce(F.max(F.when(F.col("promoted"), F.col("b"))).over(running), start)
        .alias("champion_batch_id"))
    with_prev = with_champ.withColumn(
        "prev_champion", F.coalesce(F.lag("champion_batch_id").over(order), start))
    prev_err = pairs.select(F.col("m").alias("prev_champion"), "b",
                            F.col("n_wrong").alias("champ_wrong"))
    out = with_prev.join(prev_err, ["prev_champion", "b"], "left")
    return out.select(
        F.col("b").alias("batch_id"),
        (F.col("own_wrong") / F.col("n_test")).alias("error"),
        (F.col("champ_wrong") / F.col("n_test")).alias("champion_error"),
        F.col("champion_batch_id").cast("bigint").alias("champion_batch_id"),
        "promoted")
