"""Point-in-time running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.lookup import lookup_join


def add_totals_as_of(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add to each row the totals of events with the same key and a strictly earlier timestamp.

    Both DataFrames must have the ``keys`` and ``time_col`` columns. All other columns of ``events`` are summed.

    A single window per key would send a hot key to one task. To limit skew, each total combines a running
    sum of daily aggregates for prior days with a running sum over earlier timestamps on the same day.
    """
    measures = [column for column in events.columns if column not in (*keys, time_col)]
    sums = [F.sum(measure).alias(measure) for measure in measures]

    def sum_preceding(
        agg_df: DataFrame, partition_cols: Sequence[str], order_col: str, suffix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = [
            F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name + suffix)
            for name in measures
        ]
        return agg_df.select(*partition_cols, order_col, *totals)

    with_day = df.withColumn("_day", F.to_date(time_col))
    timeline = union_all([events, df.select(*keys, time_col)]).withColumn(
        "_day", F.to_date(time_col)
    )
    intraday = sum_preceding(
        timeline.groupBy(*keys, "_day", time_col).agg(*sums),
        [*keys, "_day"],
        time_col,
        "_that_day",
    )
    prior_days = sum_preceding(
        timeline.groupBy(*keys, "_day").agg(*sums), keys, "_day", "_earlier"
    )
    joined = lookup_join(
        lookup_join(with_day, intraday, [*keys, "_day", time_col]),
        prior_days,
        [*keys, "_day"],
    )
    return joined.selectExpr(
        *df.columns,
        *(f"{name}_earlier + {name}_that_day AS {name}" for name in measures),
    )
