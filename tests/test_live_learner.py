"""The learner as a running query, late files, and tables of many micro-batches.  All feed lines are made up."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rulegrove.operators import scoring
from rulegrove.operators.bins import BinCatalog, bin_features
from rulegrove.operators.examples import FEATURE_COLUMNS
from rulegrove.operators.scoring import cell_map, predict, rule_keys
from rulegrove.plans.archive import archive_examples
from rulegrove.sources.tables import FEED_LINES_SCHEMA, read_bin_ranges, read_feed_lines, read_tree_rules
from rulegrove.streaming.epochs import EpochTable, latest_per_key
from rulegrove.streaming.jobs import metrics_series
from rulegrove.streaming.learner import LearnerHandler, LearnerTables, start_learner
from rulegrove.streaming.sinks import arriving_now

from conftest import tables_dir
from frames import spark_rows


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def line(image: int, seconds: int, votes: int = 5) -> str:
    return f"{image},{seconds},2012-01-01,a title here,{votes},abc,3,pics,2,{seconds},{votes},{votes},someone,,"


@pytest.fixture(scope="module")
def catalog(spark):
    return BinCatalog.from_table(read_bin_ranges(spark, tables_dir("sf0.001")))


def land(text: list[str], where: str, name: str) -> None:
    with open(f"{folder()}/{name}", "w") as file:
        file.write("\n".join(text))
    os.replace(file.name, f"{where}/{name}")


def wait_for(spark, tables, n: int) -> list:
    for _ in range(240):
        rows = metrics_series(spark, tables).where("status != 'empty'").orderBy("batch_id").collect()
        if len(rows) >= n and rows[-1]["champion_id"] is not None:
            return rows
        time.sleep(0.5)
    raise AssertionError(f"fewer than {n} batches were learned")


def test_learner_runs_until_stopped_and_reports_each_batch(spark, catalog):
    landing, tables = folder(), LearnerTables(folder(), catalog)
    query = start_learner(arriving_now(spark.readStream.text(landing)), tables, catalog, every="1 second", ties=FEATURE_COLUMNS)
    try:
        # It runs before the first line lands.
        assert query.isActive and metrics_series(spark, tables).count() == 0
        land([line(i % 30, 1000 + i, i % 40) for i in range(60)] + ["not a submission"], landing, "a.txt")
        first = wait_for(spark, tables, 1)
        assert sum(r["n_lines"] for r in first) == 61 and first[0]["n_train"] + first[0]["n_test"] == 30
        land([line(i, 2000 + i) for i in range(20)], landing, "b.txt")
        deadline = time.time() + 120
        while sum(r["n_lines"] for r in metrics_series(spark, tables).collect()) < 81:
            assert query.isActive and time.time() < deadline
            time.sleep(0.5)
    finally:
        query.stop()
    assert not query.isActive and query.exception() is None
    champion = wait_for(spark, tables, 1)[-1]["champion_id"]
    assert tables.rules.read(spark).where(F.col("batch_id") == champion).count() > 0


def test_late_file_learns_only_its_own_batch(spark, catalog):
    lines = read_feed_lines(spark, tables_dir("sf0.001")).where("arrived_at is not null")
    first = lines.agg(F.min(F.unix_seconds("arrived_at"))).first()[0] // 240
    batch = F.floor(F.unix_seconds("arrived_at") / 240) - first
    late = (batch == 20) & (F.col("line_id") % 2 == 0)
    day = lines.where(batch < 60)
    tables, whole = LearnerTables(folder(), catalog), LearnerTables(folder(), catalog)
    learner = LearnerHandler(tables, catalog)
    learner(day.where(~late), 0)
    learner(day.where(late), 1)
    LearnerHandler(whole, catalog)(day, 0)
    assert spark_rows(metrics_series(spark, tables)) == spark_rows(metrics_series(spark, whole))
    assert [r[0] for r in tables.metrics.read(spark, from_=1).select("batch_id").collect()] == [first + 20]
    redecided = tables.decisions.read(spark, from_=1).agg(F.min("batch_id"), F.count("*")).first()
    assert redecided[0] == first + 20 and redecided[1] < 40


def test_many_micro_batches_are_read_from_few_folders(spark):
    table = EpochTable(f"{folder()}/t", spark.createDataFrame([], "k bigint, v bigint").schema, latest_per_key(["k"]), every=3)

    def rows(epoch: int):
        return spark.createDataFrame([(epoch % 4, epoch), (100 + epoch, epoch)], "k bigint, v bigint")

    expected = {}
    for epoch in range(29):
        table.write(rows(epoch), epoch)
        expected |= {epoch % 4: epoch, 100 + epoch: epoch}
    assert dict(table.read(spark).select("k", "v").collect()) == expected
    assert len(table.live(spark)) <= 4 and len(os.listdir(table.path)) < 12
    # The last micro-batch runs again, also where its folder was merged at once.
    table.write(rows(28), 28)
    table.write(rows(29), 29)
    table.write(rows(29), 29)
    expected |= {1: 29, 129: 29}
    assert dict(table.read(spark).select("k", "v").collect()) == expected
    restarted = EpochTable(table.path, spark.createDataFrame([], "k bigint, v bigint").schema, latest_per_key(["k"]), every=3)
    restarted.write(rows(30), 30)
    assert dict(restarted.read(spark).select("k", "v").collect()) == expected | {2: 30, 130: 30}


def test_large_maps_score_the_same_without_a_hot_cell(spark, catalog, monkeypatch):
    sf = tables_dir("sf0.001")
    binned = bin_features(archive_examples(spark, sf), catalog).select("image_id", "label", *catalog.bin_columns())
    cmap = cell_map(rule_keys(read_tree_rules(spark, sf), catalog), catalog, ["model_id"], order_col="leaf_no")
    small = predict(binned, cmap, catalog, n_models=8)
    monkeypatch.setattr(scoring, "MAX_BROADCAST_MAP_ROWS", 0)
    large = predict(binned, cmap, catalog, n_models=8)
    assert spark_rows(small) == spark_rows(large.select(*small.columns))
    assert "_salt" in large._jdf.queryExecution().optimizedPlan().toString()


def test_feed_schema_is_what_text_lines_become(spark):
    lines = arriving_now(spark.createDataFrame([("x",)], "value string"))
    assert [(f.name, f.dataType) for f in lines.schema] == [(f.name, f.dataType) for f in FEED_LINES_SCHEMA]
