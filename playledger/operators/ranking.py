"""Running totals and exact percentiles for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from playledger.functions.columns import ColumnOrName, null_to_zero
from playledger.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order: ColumnOrName,
    weight_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<weight>`` and ``total_<weight>`` for each weight column, within each group.

    ``order`` must be unique within a group: aggregate ties first, which also removes their skew.
    Rows are range-partitioned and each partition is summed in its own task, so only one subtotal
    per partition is needed to compute the starting offsets.
    """
    # Range boundaries are sampled, so materialize them before two plans depend on them. The struct
    # makes the join null-safe and acts as a constant key when there are no group columns.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order).withColumns(
            {"_range": spark_partition_id(), "_group": struct(lit(0), *group_cols)}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .select(
            "_group",
            "_range",
            *[
                null_to_zero(F.sum(name).over(preceding_window)).alias(f"start_{name}")
                for name in weight_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in weight_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns,
        *[
            (col(f"start_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in weight_cols
        ],
        *[f"total_{name}" for name in weight_cols],
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles as ``p<N>`` columns for each group with a non-null value.

    ``p<N>`` is the value at rank ``ceil(N * n / 100)`` among the group's ``n`` ascending values.
    """
    frequencies = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = with_running_totals(frequencies, value_col, ["count"], group_cols)
    scaled_rank = col("running_count") * 100
    return ranked.groupBy(*group_cols).agg(
        *[
            F.min(when(scaled_rank >= col("total_count") * p, col(value_col))).alias(
                f"p{p}"
            )
            for p in percentiles
        ]
    )
