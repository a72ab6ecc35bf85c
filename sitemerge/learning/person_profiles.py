"""Person profiles used for matching: gender, birthdate, and all current and historical names and addresses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import parallel_map
from sitemerge.sources.database import Database

_PROFILE_FIELDS = {
    "person_name": {
        "given": "given_name",
        "middle": "middle_name",
        "family": "family_name",
    },
    "person_address": {
        "street": "address1",
        "village": "city_village",
        "postcode": "postal_code",
    },
}


@dataclass(frozen=True)
class PersonProfiles:
    """Persons keyed by ``site`` and ``id``, with one ``variant`` row per distinct name and address."""

    persons: DataFrame
    names: DataFrame
    addresses: DataFrame

    def only(self, persons: DataFrame) -> PersonProfiles:
        """Return profiles for the given ``persons``, with names and addresses filtered to match."""

        def filter_variants(variants: DataFrame) -> DataFrame:
            return materialize(
                variants.join(persons, ["id", "site"], "left_semi"), "variants"
            )

        return PersonProfiles(
            persons,
            *parallel_map(
                persons.sparkSession, filter_variants, [self.names, self.addresses]
            ),
        )


def build_person_profiles(sites: Database) -> PersonProfiles:
    """Return non-voided persons with ``gender``, ``birthdate`` and ``profile``, a hash of all matching attributes."""
    names, addresses = parallel_map(
        sites.stored("person").sparkSession,
        lambda entity: _collect_variants(sites, entity),
        _PROFILE_FIELDS,
    )
    gender_expr = (
        "if(upper(trim(gender)) IN ('F', 'M'), upper(trim(gender)), NULL) AS gender"
    )
    persons = sites.rows("person", gender_expr, "birthdate", where="voided = 0")
    for variants, hash_col in ((names, "names"), (addresses, "addresses")):
        variant_hashes = variants.groupBy("id", "site").agg(
            F.bit_xor(F.xxhash64(F.to_json("variant"))).alias(hash_col)
        )
        persons = persons.join(variant_hashes, ["id", "site"], "left")
    profile_hash = F.xxhash64("gender", "birthdate", "names", "addresses")
    return PersonProfiles(persons.withColumn("profile", profile_hash), names, addresses)


def _collect_variants(sites: Database, entity: str) -> DataFrame:
    normalized_fields = ", ".join(
        f"nullif(lower(trim({column})), '') AS {field}"
        for field, column in _PROFILE_FIELDS[entity].items()
    )
    df = sites.delivered(
        entity,
        "person_id",
        f"struct({normalized_fields}) AS variant",
        where="person_id IS NOT NULL",
    )
    return materialize(
        df.selectExpr("site", "person_id AS id", "variant").distinct(), "variants"
    )
