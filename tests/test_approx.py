"""The distinct-image sketch is exact for small batches and within 5% otherwise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulegrove.functions.batches import batch_id
from rulegrove.plans import feed as FD


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sketch_accuracy(spark, request, which):
    root = request.getfixturevalue(which)
    approx = FD.approx_distinct_images_per_batch(spark, root)
    exact = (FD.parsed_feed(spark, root).where(F.col("reason").isNull())
             .withColumn("batch_id", batch_id(F.col("arrived_at")))
             .groupBy("batch_id").agg(F.count_distinct("image_id").alias("exact")))
    joined = approx.join(exact, "batch_id", "full").collect()
    assert joined
    for r in joined:
        assert r["approx_images"] is not None and r["exact"] is not None
        if r["exact"] <= 20:
            assert r["approx_images"] == r["exact"]
        else:
            assert abs(r["approx_images"] - r["exact"]) <= 0.05 * r["exact"]
