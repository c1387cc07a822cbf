"""Running totals and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from papertwine.runtime import materialize, get_parallelism


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``position``, the exclusive running sum of ``weight`` per group, and ``group_weight``.

    A window over ``group_by`` would sort a whole group in one task. Instead, the rows are
    range-partitioned, summed within each partition, and offset by the preceding partitions' totals.
    ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_by, *order_by
    )
    rows = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_weight": weight})
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        rows.groupBy(*group_by, "_range")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *group_by,
            "_range",
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_start"
            ),
            F.sum("_sum").over(group_window).alias("group_weight"),
        )
    )
    running_window = Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn(
            "_within", F.sum("_weight").over(running_window) - col("_weight")
        )
        .join(offsets, [*group_by, "_range"])
        .select(*df.columns, expr("_start + _within AS position"), "group_weight")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies this limit before the shuffle, which shrinks skewed groups early.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
