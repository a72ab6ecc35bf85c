"""Edge cases for column expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from sitemerge.functions.dates import cycle_start, descending_time_key, seconds_between
from sitemerge.functions.grading import format_percent
from tests.support import assert_rows_equal


def test_format_percent_is_exact_and_rounds_half_up(spark):
    cases = [
        (2, 3, "66.67%"),
        (1, 20_000, "0.01%"),
        (1, 20_001, "0.00%"),
        (201, 20_000, "1.01%"),
        (7, 7, "100.00%"),
        (123_456, 10, "1234560.00%"),
        (2**62, 2**61, "200.00%"),
        (5, 0, "0%"),
    ]
    counts_df = spark.createDataFrame(cases, "part bigint, whole bigint, text string")
    assert_rows_equal(
        counts_df.withColumn("text", format_percent(F.col("part"), F.col("whole"))),
        cases,
    )


def test_cycle_starts_at_2am_on_first_of_month(spark):
    cases = [
        (datetime(2024, 1, 1, 1, 59, 59, 999999), datetime(2023, 12, 1, 2)),
        (datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 2)),
        (datetime(2001, 4, 1, 2, 30), datetime(2001, 4, 1, 2)),
    ]
    timestamps_df = spark.createDataFrame(
        cases, "moment timestamp_ntz, cycle timestamp_ntz"
    )
    assert_rows_equal(
        timestamps_df.withColumn("cycle", cycle_start(F.col("moment"))), cases
    )


def test_time_differences_ignore_daylight_saving_time(spark):
    early = datetime(2024, 3, 10, 1)
    late = datetime(2024, 3, 10, 4, 0, 0, 500_000)
    intervals_df = spark.createDataFrame(
        [(early, late), (None, late), (late, early)],
        "start timestamp_ntz, end timestamp_ntz",
    )
    sorted_df = intervals_df.orderBy(descending_time_key(F.col("start"))).select(
        seconds_between(F.col("start"), F.col("end"))
    )
    assert [seconds for (seconds,) in sorted_df.collect()] == [-10800.5, 10800.5, None]
