"""Merges for entities with nested data: users (role grants) and orders (prescription details)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.frames import get_first_per_key
from sitemerge.operators.id_maps import map_by_uuid, remap_foreign_key
from sitemerge.operators.lookup import lookup_join
from sitemerge.plans.entity_merge import EntityMerge
from sitemerge.runtime.threads import once
from sitemerge.schema import GRANTED_ROLES_EXPR
from sitemerge.sources.store import Dataset

MIGRATED_GRANTS_DATASET = "tracking/user_role"


class UserMerge(EntityMerge):
    """Merge users, mapping only eligible accounts and migrating their roles."""

    revised_columns = ("roles",)

    @property
    def granted_roles(self) -> str:
        """SQL expression for an account's roles, deduplicated under the collation, keeping the first spelling."""
        return self.merge.collation.distinct(GRANTED_ROLES_EXPR)

    def map_entries(self) -> DataFrame:
        eligible = self.candidates().select(*SOURCE_KEY, "uuid").distinct()
        by_uuid = map_by_uuid(eligible, self._uuid_holders(), self.merge.collation)
        without_uuid = (
            self.admitted()
            .filter("uuid IS NULL")
            .select(*SOURCE_KEY, "target_id", "uuid")
        )
        return by_uuid.union(without_uuid)

    @once
    def saved_grants(self) -> Dataset:
        """Stage each site grant that maps to a merged user, with its source and target user ids.

        The grants of an unmapped account, such as a retired one, go to the first mapped account of
        its site with the same system id.
        """
        accounts = self.merge.collation.keyed(
            self.merge.sites.rows(self.entity, "system_id", "roles"), ["system_id"]
        )
        accounts = remap_foreign_key(accounts, "id", self.id_map(), into="own_id")
        fallback_accounts = accounts.filter("own_id IS NOT NULL").groupBy(
            "system_id", "site"
        )
        fallback_accounts = fallback_accounts.agg(
            F.min_by("own_id", "id").alias("heir_id")
        )
        grants = lookup_join(
            accounts, fallback_accounts, ["system_id", "site"]
        ).selectExpr(
            "site",
            "id AS source_id",
            "coalesce(own_id, heir_id) AS target_id",
            f"explode({self.granted_roles}) role",
        )
        return self.merge.staging.write(
            MIGRATED_GRANTS_DATASET,
            grants.filter("target_id IS NOT NULL"),
            ["role", *SOURCE_KEY],
        )

    @once
    def carried_grants(self) -> DataFrame:
        return self.merge.read(self.saved_grants())

    def revise(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Append any migrated roles that a user lacks, leaving the existing roles unchanged."""
        if "roles" not in columns:
            return df
        migrated_roles = self.carried_grants().groupBy(F.col("target_id").alias("id"))
        migrated_roles = migrated_roles.agg(
            F.array_sort(F.collect_set("role")).alias("carried")
        )
        existing_roles = "coalesce(roles, array())"
        roles = F.expr(
            f"coalesce(concat({existing_roles}, {self.merge.collation.distinct('carried', besides=existing_roles)}), roles)"
        )
        return (
            df.join(migrated_roles, "id", "left")
            .withColumn("roles", roles)
            .drop("carried")
        )


class OrderMerge(EntityMerge):
    """Merge orders, joining prescription details via the order map so existing orders are backfilled too."""

    revised_columns = ("previous_order_id", "drug_order")

    def _offers(self) -> DataFrame:
        site_details = self.merge.sites.delivered(
            self.entity, "drug_order AS offered"
        ).filter("offered IS NOT NULL")
        return remap_foreign_key(
            site_details.withColumnRenamed("id", "source_id"),
            "source_id",
            self.id_map(),
            "id",
            "inner",
        )

    def offered_details(self) -> DataFrame:
        """Return, for each merged ``id``, the first site order that maps to it and has details."""
        return get_first_per_key(self._offers(), ["id"], SOURCE_KEY)

    def attached_details(self) -> DataFrame:
        """Return the site details applied to orders that had none in central."""
        ids_with_details = self.merge.central.rows(
            self.entity, where="drug_order IS NOT NULL"
        ).select("id")
        return (
            self.offered_details()
            .join(ids_with_details, "id", "left_anti")
            .withColumnRenamed("offered", "drug_order")
        )

    def revise(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        df = super().revise(df, columns)
        if "drug_order" not in columns:
            return df
        df = df.join(self.offered_details().select("id", "offered"), "id", "left")
        return df.withColumn("drug_order", F.coalesce("drug_order", "offered")).drop(
            "offered"
        )

    def revised_cells(self) -> tuple[DataFrame, DataFrame]:
        """Return existing and proposed cells. Details are never overwritten, so only their presence is tracked."""
        existing, proposed = super().revised_cells()
        cell_exprs = "'drug_order' AS column_name", "1L AS value"
        existing_details = self.merge.central.delivered(
            self.entity, *cell_exprs, where="drug_order IS NOT NULL"
        ).drop("site")
        return existing.union(existing_details), proposed.union(
            self._offers().selectExpr("id", *cell_exprs).distinct()
        )
