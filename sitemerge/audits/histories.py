"""Audits of records linked by self-referencing foreign keys: corrections, revisions and nested groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.graphs import find_roots, label_connected_components
from sitemerge.operators.id_sets import flag_parent_exists, filter_with_parent
from sitemerge.operators.lookup import flag_key_exists
from sitemerge.sources.database import Database


def trace_to_roots(databases: Database, entity: str, foreign_key: str) -> DataFrame:
    """Trace rows with a non-null ``foreign_key`` to their roots: ``site``, ``id``, ``state``, ``root_id``, ``depth``.

    The root is the last existing row on the path. The state is 'complete' if the root's foreign key is null,
    'broken' if it references a missing row, and 'loop', with null root and depth, if the path enters a cycle.
    """
    edges_df = databases.rows(
        entity, f"{foreign_key} AS parent", where=f"{foreign_key} IS NOT NULL"
    ).withColumnRenamed("id", "node")
    paths_df = flag_parent_exists(
        find_roots(edges_df, ["site"]), "top", databases.delivered(entity), "whole"
    )
    return paths_df.selectExpr(
        "site",
        "node AS id",
        "CASE WHEN whole THEN 'complete' WHEN top IS NULL THEN 'loop' ELSE 'broken' END AS state",
        "if(whole, top, last) AS root_id",
        "int(if(whole, steps, steps - 1)) AS depth",
    )


def compute_obs_group_completeness(sites: Database, central: Database) -> DataFrame:
    """Report how much of each top-level observation group's tree exists in central, matched by uuid."""
    members_df = trace_to_roots(sites, "obs", "obs_group_id").filter("depth > 0")
    nodes_df = members_df.selectExpr(
        "site", "root_id", "stack(2, id, depth, root_id, 0) AS (id, depth)"
    ).distinct()
    node_uuids_df = nodes_df.join(sites.rows("obs", "uuid"), ["id", "site"])
    trees_df = (
        flag_key_exists(
            node_uuids_df, central.delivered("obs", "uuid"), ["uuid"], "held"
        )
        .groupBy("site", F.col("root_id").alias("obs_id"))
        .agg(
            F.count("*").alias("tree_rows"),
            F.max("depth").alias("depth"),
            F.count_if("held").alias("in_central"),
        )
    )
    state_expr = "CASE in_central WHEN tree_rows THEN 'whole' WHEN 0 THEN 'absent' ELSE 'partial' END"
    return trees_df.withColumn("state", F.expr(state_expr))


def summarize_order_revisions(sites: Database, central: Database) -> DataFrame:
    """Return one row per revision history of two or more orders, with its coverage in central."""
    raw_orders_df = sites.delivered("clinical_order", "previous_order_id")
    revisions_df = filter_with_parent(raw_orders_df, "previous_order_id", raw_orders_df)
    orders_df = sites.rows(
        "clinical_order", "uuid", "date_activated", "order_action"
    ).withColumnRenamed("id", "node")
    orders_df = label_connected_components(
        orders_df,
        revisions_df.selectExpr("site", "id AS a", "previous_order_id AS b"),
        ["site"],
    )
    return (
        flag_key_exists(
            orders_df, central.delivered("clinical_order", "uuid"), ["uuid"], "held"
        )
        .groupBy("component", "site")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("held").alias("in_central"),
            F.max(F.struct("date_activated", "node", "order_action", "held")).alias(
                "latest"
            ),
        )
        .filter("order_count > 1")
        .selectExpr(
            "site",
            "component AS history_id",
            "order_count",
            "in_central",
            "latest.node AS latest_order_id",
            "latest.order_action AS latest_action",
            "latest.held AS latest_in_central",
        )
    )
