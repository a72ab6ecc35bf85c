"""Format discrepancies between a site and central for validation reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels used in validation reports.
STATUS_MATCH = "✓ Match"
STATUS_EXTRA = "⚠ Extra in destination"
STATUS_MISSING = "✗ Missing in destination"


def grade_discrepancy(discrepancy: Column) -> Column:
    """Return the status label for a discrepancy (destination count minus source count)."""
    return (
        F.when(discrepancy > 0, STATUS_EXTRA)
        .when(discrepancy < 0, STATUS_MISSING)
        .otherwise(STATUS_MATCH)
    )


def format_percent(count: Column, total: Column) -> Column:
    """Format ``count / total`` like '66.67%', or '0%' if ``total`` is zero. Uses exact arithmetic, rounding half up."""
    count = count.cast("decimal(20, 0)")
    total = total.cast("decimal(20, 0)")
    basis_points = F.call_function("div", count * 20000 + total, total * 2)
    formatted = F.format_string(
        "%d.%02d%%",
        F.call_function("div", basis_points, F.lit(100)),
        basis_points % 100,
    )
    return F.when(total == 0, "0%").otherwise(formatted)
