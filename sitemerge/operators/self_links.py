"""Self-referencing foreign keys (self links), such as from an order to the order it revises.

They can be remapped only once the table's own id map exists. Site rows then supply the values for
every merged row they map to, including rows already in central. Foreign keys are resolved in *groups*:
the first site row with any non-null key in a group supplies all values for that group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import build_stack_expr
from sitemerge.operators.id_maps import prune_id_map, remap_foreign_key


def resolve_self_links(
    id_map: DataFrame, fk_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per resolved foreign key: the merged ``id``, the ``column_name`` and its ``new_value``.

    The id map must include the foreign key columns of its site rows. The new value comes from the selected
    site row, remapped through that site's id map; it is null if the source value is null or unmapped.
    """
    has_fk_conditions = [
        " OR ".join(f"{fk} IS NOT NULL" for fk in group) for group in fk_groups
    ]
    first_row_exprs, stack_rows = [], []
    for index, group in enumerate(fk_groups):
        alias = f"decider{index}"
        first_row_exprs.append(
            f"min(if({has_fk_conditions[index]}, struct(site, source_id, {', '.join(group)}), NULL)) AS {alias}"
        )
        stack_rows += [(f"'{fk}'", f"{alias}.site", f"{alias}.{fk}") for fk in group]
    selected_df = (
        id_map.filter(" OR ".join(has_fk_conditions))
        .groupBy(F.col("target_id").alias("id"))
        .agg(*map(F.expr, first_row_exprs))
        .selectExpr(
            "id", build_stack_expr(("column_name", "site", "new_value"), stack_rows)
        )
        .filter("site IS NOT NULL")
    )
    pruned_id_map = prune_id_map(
        id_map, id_map, [fk for group in fk_groups for fk in group]
    )
    return remap_foreign_key(selected_df, "new_value", pruned_id_map).drop("site")


def apply_self_links(
    df: DataFrame, updates_df: DataFrame, fk_columns: Sequence[str]
) -> DataFrame:
    """Overwrite the ``fk_columns`` of merged rows with their resolved values. All other values are unchanged."""
    has_update_exprs = (
        F.expr(f"bool_or(column_name = '{fk}') AS {fk}_decided") for fk in fk_columns
    )
    new_value_exprs = (
        F.expr(f"max(if(column_name = '{fk}', new_value, NULL)) AS {fk}_new")
        for fk in fk_columns
    )
    select_exprs = [
        (
            f"if({column}_decided, {column}_new, {column}) AS {column}"
            if column in fk_columns
            else column
        )
        for column in df.columns
    ]
    return df.join(
        updates_df.groupBy("id").agg(*has_update_exprs, *new_value_exprs), "id", "left"
    ).selectExpr(*select_exprs)


def get_self_link_changes(
    central_df: DataFrame, updates_df: DataFrame, fk_columns: Sequence[str]
) -> DataFrame:
    """Return each foreign key update with its ``old_value``, which is null for newly inserted rows."""
    old_value_sql = " ".join(
        [
            "CASE column_name",
            *(f"WHEN '{fk}' THEN {fk}" for fk in fk_columns),
            "END AS old_value",
        ]
    )
    return updates_df.join(central_df, "id", "left").selectExpr(
        "id AS target_id", "column_name", old_value_sql, "new_value"
    )
