"""Dense 1-based positions within groups, without funnelling a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` hash-partitions by the
group, so a company holding a third of all rows is numbered by a single task;
without a group it moves the whole table into one partition. Here the rows
are instead range-partitioned on (group, order) keys, which the sampler splits
evenly even inside a hot group, and each row's position is its index within
its partition plus the number of rows of its group in earlier partitions.
The per-(partition, group) counts are a small table: at most one row per
group plus one per partition boundary.

The order keys must be a total order (end them with a unique key), so the
numbering is deterministic and survives recomputation after a lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamload.sources.tables import ensure_checkpoint_dir

_PID, _LOCAL, _N, _START, _OFF = "_pos_pid", "_pos_local", "_pos_n", "_pos_start", "_pos_off"


def with_positions(
    df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position"
) -> DataFrame:
    """Add ``name``: 1..n within each group of ``group_cols`` in the given order.

    ``order`` holds sort expressions (``F.col(c).asc()``, ``desc_nulls_last()``,
    ...). Null group values form a group of their own.
    """
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    sorted_df = df.orderBy(*keys)
    pid = F.spark_partition_id().cast("bigint")
    # monotonically_increasing_id = (partition index << 33) + row index in partition
    local = F.monotonically_increasing_id() - pid * F.lit(1 << 33)
    # Both the per-partition counts and the final join must see the very same
    # partitions. Two evaluations of the sort could be coalesced differently
    # by adaptive execution, so the indexed rows are checkpointed once (to the
    # shared checkpoint folder) and both branches read that copy.
    ensure_checkpoint_dir(df.sparkSession)
    indexed = sorted_df.withColumns({_PID: pid, _LOCAL: local}).checkpoint(eager=True)

    stats = indexed.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias(_N), F.min(_LOCAL).alias(_START)
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    if not group_cols:
        earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_OFF, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).cast("bigint"))
    stats = stats.select(
        F.col(_PID).alias("_s" + _PID),
        *[F.col(g).alias("_s_" + g) for g in group_cols],
        _START, _OFF,
    )

    cond = [F.col(_PID) == F.col("_s" + _PID)]
    cond += [F.col(g).eqNullSafe(F.col("_s_" + g)) for g in group_cols]
    joined = indexed.join(stats, reduce(lambda a, b: a & b, cond), "inner")
    position = (F.col(_LOCAL) - F.col(_START) + F.lit(1) + F.col(_OFF)).cast("bigint")
    return joined.withColumn(name, position).select(*df.columns, name)


def assign_ids(rows: DataFrame, last_id: int) -> DataFrame:
    """Add ``new_id`` = last_id + rank by seq: consecutive, increasing, above every used id.

    ``last_id`` is the last id ever assigned (kept with the tables), not the
    current maximum, so ids of deleted rows are never handed out again.
    """
    ranked = with_positions(rows, [], [F.col("seq").asc()], "_rank")
    return ranked.withColumn("new_id", F.lit(last_id).cast("bigint") + F.col("_rank")).drop("_rank")
