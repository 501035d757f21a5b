"""The keyed table behind the streaming jobs: upserts, merging, replays and what stays on disk."""

import os
import random

import pytest

from saleslake.streaming.keyed import READABLE, KeyedTable

ROW = "id BIGINT, region STRING, n INT"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("merge_after", [1, 3])
def test_holds_the_last_row_of_every_key(spark, scratch, merge_after):
    table = KeyedTable(spark, scratch, ["id", "region"], buckets=4, merge_after=merge_after)
    expected, rng = {}, random.Random(5)
    for i in range(7):
        batch = {(rng.randrange(12), rng.choice(["a", None])): i for _ in range(5)}
        expected |= batch
        rows = spark.createDataFrame([(*k, n) for k, n in batch.items()], ROW)
        table.upsert(rows, i)
        if i % 3 == 0:  # the same batch again, by a run that starts anew
            KeyedTable(spark, scratch, ["id", "region"], merge_after=merge_after).upsert(rows, i)
        assert _rows(table.read()) == sorted([(*k, n) for k, n in expected.items()], key=str)


def test_reading_does_not_grow_with_the_batches(spark, scratch):
    table = KeyedTable(spark, scratch, ["id"], buckets=2)
    for i in range(6):
        table.upsert(spark.createDataFrame([(1, "a", i), (2, "b", i), (3, "c", i)], ROW), i)
    assert len(table.read().inputFiles()) <= 2
    assert table.read().count() == 3
    assert len(os.listdir(f"{scratch}/data")) <= 2 * READABLE  # a batch and its merge for each readable state


def test_only_buckets_with_a_changed_key_are_written(spark, scratch):
    table = KeyedTable(spark, scratch, ["id"], buckets=8)
    table.upsert(spark.createDataFrame([(i, "a", 0) for i in range(100)], ROW))
    before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(7, "a", 1)], ROW))
    assert len(before & set(table.read().inputFiles())) == 7
    table.upsert(spark.createDataFrame([], ROW))
    assert table.read().count() == 100


def test_unwritten_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{scratch}/none", ["id"]).read()
