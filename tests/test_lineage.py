"""Lineage cuts go when the block that needs them ends; literals keep any text."""

import os

from rulegrove.functions.literals import struct_array
from rulegrove.lineage import cut_lineage, temporary_cuts


def test_cuts_last_as_long_as_their_block(spark):
    with temporary_cuts(spark):
        with temporary_cuts(spark):
            gone, kept = cut_lineage(spark.range(3)), cut_lineage(spark.range(4), keep=True)
            files = {df: df.inputFiles()[0].removeprefix("file://") for df in (gone, kept)}
        assert not os.path.exists(files[gone]) and kept.count() == 4
    assert not os.path.exists(files[kept])


def test_names_with_quotes_and_backslashes(spark):
    names = ["it's", "a\\b", "c\\'d"]
    found = spark.range(1).select(struct_array(["name"], [[n] for n in names]).alias("x")).first()
    assert [r["name"] for r in found["x"]] == names
