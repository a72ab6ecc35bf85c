"""Strict mode: fail the load on duplicate user or order group keys instead of skipping the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation
from sitemerge.operators.frames import build_stack_expr, union_all
from sitemerge.operators.keys import MAX_KEYS_IN_MESSAGE, DuplicateKeyError
from sitemerge.plans.rules import IS_PERSONAL_ACCOUNT
from sitemerge.sources.database import Database

# Maps each account check to the column that must be unique.
_ACCOUNT_CHECKS = {
    "user_uuid": "uuid",
    "user_system_id": "system_id",
    "user_person": "person_id",
}


def find_strict_violations(
    sites: Database, central: Database, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Return the keys that would fail a strict load, checking each site against central independently.

    A duplicate key within a site is a violation, except for an order group uuid that already exists in
    central, since those rows are all skipped. An account uuid that exists in central is also a violation.
    """
    personal_account_filter = IS_PERSONAL_ACCOUNT.format(collation=collation.value)
    accounts = sites.rows(
        "users",
        *_ACCOUNT_CHECKS.values(),
        where=f"retired = 0 AND {personal_account_filter}",
    )
    stack_rows = [
        (f"'{check}'", f"string({column})") for check, column in _ACCOUNT_CHECKS.items()
    ]
    group_uuid_exprs = ("'order_group_uuid' AS check_name", "uuid AS key_value")
    site_keys = [
        accounts.selectExpr(
            "site", build_stack_expr(("check_name", "key_value"), stack_rows)
        ),
        sites.rows("order_group", "uuid").selectExpr("site", *group_uuid_exprs),
    ]
    central_keys = [
        central.rows("users", "uuid").selectExpr(
            "'user_uuid' AS check_name", "uuid AS key_value"
        ),
        central.rows("order_group", "uuid").selectExpr(*group_uuid_exprs),
    ]
    join_keys = ["key_value", "check_name"]
    site_counts = (
        collation.keyed(union_all(site_keys), ["key_value"])
        .filter("key_value IS NOT NULL")
        .groupBy(*join_keys, "site")
    )
    site_counts = site_counts.agg(F.count("*").alias("site_rows"))
    central_counts = collation.keyed(union_all(central_keys), ["key_value"]).groupBy(
        *join_keys
    )
    central_counts = central_counts.agg(F.count("*").alias("central_rows"))
    is_duplicate = F.col("site_rows") > 1
    exists_in_central = F.col("central_rows") > 0
    is_violation = (
        F.when(F.col("check_name") == "user_uuid", is_duplicate | exists_in_central)
        .when(
            F.col("check_name") == "order_group_uuid", is_duplicate & ~exists_in_central
        )
        .otherwise(is_duplicate)
    )
    return (
        site_counts.join(central_counts, join_keys, "left")
        .fillna({"central_rows": 0})
        .filter(is_violation)
        .select("check_name", "site", "key_value", "site_rows", "central_rows")
    )


def require_no_violations(
    sites: Database, central: Database, collation: Collation = Collation.EXACT
) -> None:
    """Raise DuplicateKeyError, listing the first offending keys, if there are any strict mode violations."""
    violations = find_strict_violations(sites, central, collation)
    if examples := violations.orderBy("site", "check_name", "key_value").take(
        MAX_KEYS_IN_MESSAGE
    ):
        keys = "; ".join(
            f"{row.site} {row.check_name} {row.key_value!r}" for row in examples
        )
        raise DuplicateKeyError(f"strict load refused: {keys}")
