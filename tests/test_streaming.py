"""Streaming jobs equal their batch counterparts, also after a stop and restart.

The feed is landed as several files, split so that one 240-second batch
straddles two files.  Half of the files land, the stream runs and stops, the
rest land and it resumes: once in order of arrival and one file per
micro-batch, once in reverse and several files at a time.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rulegrove.functions.batches import batch_id
from rulegrove.operators.batch_learning import learn_groups
from rulegrove.operators.bins import BinCatalog
from rulegrove.plans import backfill as BF
from rulegrove.plans import feed as FD
from rulegrove.sources.feed import parse_lines, valid_submissions
from rulegrove.sources.tables import read_bin_ranges, read_feed_lines, read_repost_history
from rulegrove.streaming import jobs as J
from rulegrove.streaming.learner import batch_examples_from_rows
from rulegrove.streaming.sinks import FILES_CONF

from conftest import tables_dir
from frames import assert_same, spark_rows

# Cut points of the landed files, as seconds after the feed's first batch
# starts; 6 h + 120 s cuts a 240-second batch in two.
CUTS = (6 * 3600 + 120, 12 * 3600, 18 * 3600)


@pytest.fixture(scope="module", params=["in order", "reversed"])
def landed(spark, request):
    """A tables folder whose feed_lines is a folder of files, landed in two steps."""
    source = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("bin_ranges", "tree_rules", "repost_history"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    lines = read_feed_lines(spark, source)
    start = lines.agg(F.min(F.unix_seconds("arrived_at"))).collect()[0][0]
    start -= start % 240
    edges = [None, *[start + c for c in CUTS], None]
    parts = []
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_seconds("arrived_at") >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_seconds("arrived_at") < edges[i + 1])
        parts.append(lines.where(cond))
    if request.param == "reversed":
        yield root, parts[::-1]
        return
    spark.conf.set(FILES_CONF, "1")
    yield root, parts
    spark.conf.unset(FILES_CONF)


def land(root, part, i):
    # One file per part, named so that files sort in arrival order.
    tmp = f"{root}/_landing_{i}"
    part.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(f"{root}/feed_lines.parquet", exist_ok=True)
    os.replace(f"{tmp}/{name}", f"{root}/feed_lines.parquet/part-{i:03d}.parquet")


def run_all(spark, root):
    return {
        "ingest": J.stream_ingest_submissions(spark, root),
        "rejects": J.stream_reject_counts(spark, root),
        "deduplicated": J.stream_dedup_submissions(spark, root),
        "reposts": J.stream_repost_counts(spark, root),
        "history": J.stream_history_upsert(spark, root),
        "examples": J.stream_examples_per_batch(spark, root),
        "metrics": J.stream_champion_metrics(spark, root),
    }


@pytest.fixture(scope="module")
def streamed(spark, landed):
    root, parts = landed
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        land(root, p, i)
    run_all(spark, root)
    for i, p in enumerate(parts[half:], start=half):
        land(root, p, i)
    return root, run_all(spark, root)


def batch_parsed(spark, root):
    return parse_lines(read_feed_lines(spark, root)).withColumn("batch_id",
                                                                batch_id(F.col("arrived_at")))


def test_ingest_equals_batch_parse(spark, streamed):
    root, out = streamed
    expected = valid_submissions(batch_parsed(spark, root)).select(*out["ingest"].columns)
    assert spark_rows(out["ingest"]) == spark_rows(expected)


def test_deduplicated_lines_equal_sql(spark, streamed):
    root, out = streamed
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW feed_lines AS SELECT * FROM read_parquet('{root}/feed_lines.parquet/*.parquet')")
    assert_same(out["deduplicated"], con, J.STREAM_DEDUP_SQL)


def test_reject_counts_equal_batch(spark, streamed):
    root, out = streamed
    expected = (batch_parsed(spark, root).where(F.col("reason").isNotNull())
                .groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
    assert spark_rows(out["rejects"]) == spark_rows(expected.select(*out["rejects"].columns))


def test_repost_counts_equal_batch(spark, streamed):
    root, out = streamed
    expected = (batch_parsed(spark, root).where(F.col("reason").isNull()).groupBy("image_id")
                .agg(F.count(F.lit(1)).alias("n_posts"), F.max("batch_id").alias("last_batch_id")))
    assert spark_rows(out["reposts"]) == spark_rows(expected)


def test_history_upsert_equals_batch_merge(spark, streamed):
    root, out = streamed
    valid = batch_parsed(spark, root).where(F.col("reason").isNull())
    delta = valid.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.max("batch_id").alias("updated_batch_id"))
    hist = read_repost_history(spark, root).select(
        "image_id", "n_posts", F.lit(None).cast("bigint").alias("updated_batch_id"))
    expected = (hist.unionByName(delta).groupBy("image_id")
                .agg(F.sum("n_posts").alias("n_posts"), F.max("updated_batch_id")
                     .alias("updated_batch_id")))
    assert spark_rows(out["history"]) == spark_rows(expected)


def test_examples_equal_batch(spark, streamed):
    root, out = streamed
    valid = valid_submissions(batch_parsed(spark, root))
    expected = batch_examples_from_rows(valid).select(*out["examples"].columns)
    assert spark_rows(out["examples"]) == spark_rows(expected)


def test_learner_metrics_equal_independent_batches(spark, streamed):
    root, out = streamed
    metrics = {r["batch_id"]: r for r in out["metrics"].collect()}
    ids = sorted(metrics)
    assert ids == list(range(ids[0], ids[-1] + 1))
    valid = valid_submissions(batch_parsed(spark, root))
    cat = BinCatalog.from_table(read_bin_ranges(spark, root))
    run = learn_groups(batch_examples_from_rows(valid), cat, ["batch_id"])
    for r in run.metrics.collect():
        m = metrics[r["batch_id"]]
        assert m["status"] == "ok"
        assert (m["n_train"], m["n_test"], m["n_rules"]) == (r["n_train"], r["n_test"], r["n_rules"])
        assert m["error"] == pytest.approx(r["error"])
    champion = {r["batch_id"]: r for r in BF.champion_table(run, cat).collect()}
    for b, c in champion.items():
        assert metrics[b]["champion_id"] == c["champion_batch_id"], b
        assert metrics[b]["champion_error"] == (None if c["champion_error"] is None
                                                 else pytest.approx(c["champion_error"])), b
    lines = read_feed_lines(spark, root).groupBy(batch_id(F.col("arrived_at")).alias("b")).count()
    n_lines = {r["b"]: r["count"] for r in lines.collect()}
    for b, m in metrics.items():
        assert m["n_lines"] == n_lines.get(b, 0)
        if b not in n_lines:
            assert m["status"] == "empty" and m["error"] == 1.0


def test_batch_jobs_on_the_landed_folder(spark, streamed):
    root, _ = streamed
    assert FD.micro_batches(spark, root).count() > 0


def test_history_compaction_keeps_the_merge(spark, landed):
    root, parts = landed
    from rulegrove.operators.history import history_sums
    from rulegrove.streaming.jobs import HistoryUpsert

    initial = history_sums(read_repost_history(spark, root)) \
        .withColumn("updated_batch_id", F.lit(None).cast("bigint"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    upsert = HistoryUpsert(path, initial, compact_every=2)
    for epoch, part in enumerate(parts):
        upsert(part, epoch)
    upsert(parts[1], 1)  # an epoch run a second time rewrites its own delta
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    valid = parse_lines(whole).where(F.col("reason").isNull()) \
        .withColumn("batch_id", batch_id(F.col("arrived_at")))
    delta = valid.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.max("batch_id").alias("updated_batch_id"))
    expected = (initial.unionByName(delta).groupBy("image_id")
                .agg(F.sum("n_posts").alias("n_posts"),
                     F.max("updated_batch_id").alias("updated_batch_id")))
    assert spark_rows(upsert.current(spark)) == spark_rows(expected)
