"""Archiving runs go on with the numbers of the runs before, whatever stops them."""

import os

import pytest
from pyspark.sql import functions as F

from feedlake.plans.archive import archive_resumed_runs, archive_run, decode_messages, reserve_numbers


def test_numbers_are_reserved_once(spark, out_dir):
    assert [reserve_numbers(spark, out_dir, *ask) for ask in (("a", 5), ("b", 3), ("a", 5), ("c", 0), ("d", 1))] == [1, 6, 1, 9, 9]
    with pytest.raises(ValueError):
        reserve_numbers(spark, out_dir, "b", 4)


def test_repeated_runs_write_the_same_objects(spark, sf001, out_dir):
    recs = decode_messages(spark, sf001).where("offset < 60").withColumn("run_id", F.when(F.col("offset") < 30, 1).cast("long"))
    first, second = recs.where("run_id = 1").cache(), recs.where("run_id is null").cache()
    names = lambda upto: sorted(f"consumer{n}.json" for n in range(1, upto + 1))
    # The first run stopped once it had its numbers.
    reserve_numbers(spark, f"{out_dir}/numbers", "1", first.count())
    for run, part in (("1", first), ("2", second), ("1", first.repartition(5))):
        archive_run(part, out_dir, run)
    total = first.count() + second.count()
    assert sorted(os.listdir(f"{out_dir}/bucket")) == names(total)
    assert spark.read.parquet(f"{out_dir}/records/*").select("object_key").distinct().count() == total


def test_every_object_holds_its_record(spark, sf001, out_dir):
    written = archive_resumed_runs(spark, sf001, out_dir)
    assert written.count() == decode_messages(spark, sf001).count() == len(os.listdir(f"{out_dir}/bucket"))
