"""Ranking and row numbering within groups that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.scratch import materialize

Columns = Sequence[Column | str]


def top_per_group(
    rows: DataFrame,
    group_by: Columns,
    order: Columns,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Each partition applies the limit before the shuffle."""
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only applies the per-partition limit automatically up to this threshold.
        with_partition_id = rows.withColumn("_task", F.spark_partition_id())
        rows = _rank_and_limit(
            with_partition_id, [*group_by, "_task"], order, limit, rank_column
        ).drop("_task", rank_column)
    return _rank_and_limit(rows, group_by, order, limit, rank_column)


def first_per_group(rows: DataFrame, group_by: Columns, order: Columns) -> DataFrame:
    return _rank_and_limit(rows, group_by, order, 1, "_rank").drop("_rank")


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Columns,
    position_column: str = "position",
) -> DataFrame:
    """Number each group's rows from 0, without shuffling a whole group into one partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by their
    group's row count in preceding partitions. The input is read twice, so pass narrow rows.
    """
    partitioned = rows.repartitionByRange(*group_by, *order).sortWithinPartitions(
        *group_by, *order
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(id_columns)).withColumn(
        "_group", F.struct(*group_by)
    )
    partition_stats = partitioned.groupBy("_group", "_range").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        "_group", "_range", (preceding_count - F.col("_first")).alias("_shift")
    )
    numbered = partitioned.join(offsets, ["_group", "_range"], "left")
    return numbered.select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias(position_column)
    )


def _rank_and_limit(
    rows: DataFrame, group_by: Columns, order: Columns, limit: int, rank_column: str
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order)
    return rows.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= limit
    )
