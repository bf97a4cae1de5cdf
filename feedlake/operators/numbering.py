"""Gap-free numbering of rows in a total order, without moving all rows to one task.

``row_number()`` over an unpartitioned window sends every row to a single task. Here
the rows are range-partitioned on the order key (Spark samples the key, so a heavy
key value is split by the tie-breaking columns), sorted within each range, and
numbered locally. A tiny table of per-range counts, one row per range, gives every
range its starting number; it is broadcast back, so the data is shuffled once.

The ranged rows are checkpointed to the session's checkpoint folder before they are
counted and numbered: range bounds come from a sample, and a sample of a shuffled input
can differ between two evaluations, so both uses must read the same materialised rows.
The checkpoint lives on reliable storage, so a lost executor cannot change the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import ensure_checkpoint_dir

_PID = "_seq_range"
_LOCAL = "_seq_local"


def number_rows(
    df: DataFrame,
    order: list[str | Column],
    name: str = "seq",
    start: int = 1,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order``, which must be a total order.

    The numbers depend only on the data and the order, not on how the input is split.
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Row position inside its range: monotonically_increasing_id is (range << 33) + position.
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    )
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a single-task window over at most num_ranges rows.
    starts = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias(
            "_base"
        ),
    )
    numbered = tagged.join(F.broadcast(starts), _PID)
    return numbered.withColumn(name, F.col("_base") + F.col(_LOCAL) + F.lit(start)).drop(_PID, _LOCAL, "_base")


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, following ``order``, which must be a total order.

    Sums run inside each range of the order; the totals of earlier ranges, one row for each, are added to them.
    """
    ranged = df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).withColumn(_PID, F.spark_partition_id())
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    totals = ranged.groupBy(_PID).agg(F.sum(value).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    inside = F.sum(value).over(Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = ranged.withColumn(name, inside).join(F.broadcast(totals.select(_PID, before.alias("_base"))), _PID)
    return summed.withColumn(name, F.col(name) + F.col("_base")).drop(_PID, "_base")
