"""Poster records, the bounded history and the date-sorted feed, against SQL and small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulegrove.operators.running import running_totals
from rulegrove.plans import feed as FD
from rulegrove.plans import history as H
from rulegrove.plans import posters as P
from rulegrove.session import job_dir

from conftest import duck_views
from frames import assert_same

CASES = [(P.author_record, P.AUTHOR_RECORD_SQL), (H.bounded_history, H.BOUNDED_HISTORY_SQL),
         (FD.sort_feed_by_date, FD.SORTED_FEED_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_views(root), sql)


def test_running_totals_across_parts(spark):
    rows = [("a", t, t % 5 + 1) for t in range(-40, 60, 3)] * 2 + [("b", 7, 1)]
    got = running_totals(spark.createDataFrame(rows, "who string, t long, n long"), ["who"], "t", ["n"], 3)
    expected = {(w, t): (sum(n for v, s, n in rows if v == w and s == t),
                         sum(n for v, s, n in rows if v == w and s < t)) for w, t, _ in rows}
    assert {(r["who"], r["t"]): (r["n"], r["n_before"]) for r in got.collect()} == expected


def test_bounded_history_is_stored(spark, sf001):
    last = H.bounded_history(spark, sf001).orderBy(F.desc("day")).first()
    stored = spark.read.parquet(f"{job_dir(spark, 'bounded_history', sf001)}/history")
    kept = stored.agg(F.count("*"), F.count_distinct("image_id"), F.sum("n_posts")).first()
    assert tuple(kept) == (last["n_kept"], last["n_kept"], last["n_kept_posts"])


def test_sorted_files_give_the_order(spark, sf001):
    rows = FD.sort_feed_by_date(spark, sf001).orderBy("pos").collect()
    folder = f"{job_dir(spark, 'sort_feed_by_date', sf001)}/lines"
    files = spark.read.text(folder, wholetext=True).select("value", F.input_file_name().alias("name"))
    written = "".join(r["value"] for r in files.orderBy("name").collect())
    assert written == "".join(r["line"] + "\n" for r in rows)
