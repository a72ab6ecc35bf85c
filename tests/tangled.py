"""Value pools for a small synthetic extract with a high rate of edge cases.

The pools have low cardinality, which produces frequent UUID collisions, dangling and circular references,
duplicate persons, duplicate rows (including in central) and nulls in every nullable column.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from sitemerge.schema import CENTRAL

SITES = ("site_01", "site_02", "Ünit 3")
IDS = (-3, 0, *range(1, 17), 2**33 + 5, 2**40)
TEXTS = ("a", "A", " a ", "", "NULL", 'q"u,o\\te', "two\r\nlines", "straße", "😀")
TIMES = (
    datetime(2024, 3, 1, 1, 59, 59, 999999),
    datetime(2024, 3, 1, 2),
    datetime(2024, 3, 1, 2) + timedelta(hours=720),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 8, 5, 9),
    datetime(1969, 12, 31, 23),
)
VALUE_POOLS_BY_COLUMN = {
    "uuid": [*(f"u{number}" for number in range(70)), "U1", " u2", "u3 ", ""],
    "address1": ["here"],
    "city_village": ["here"],
    "postal_code": ["here"],
    "source_system_uuid": ["run1", "run2"],
    "origin_site": [*SITES, *SITES, "closed_site", CENTRAL],
    "person_id2": IDS,
    "creator": [*IDS, *range(2**40 + 1, 2**40 + 9)],
    "changed_by": IDS,
    "voided_by": IDS,
    "voided": [0] * 9 + [1, 2],
    "retired": [0] * 5 + [1],
    "preferred": [1, 1, 0, 2],
    "location_id": [1, 2, 7, 99],
    "identifier_type": [1, 1, 1, 2],
    "identifier": [
        "NR0000000013",
        " nr0000000013",
        "NR0000000020",
        "NR0000000045",
        "NR0000000045\n",
        "NR1",
        " ",
        "ß",
        "ss",
    ],
    "system_id": ["admin", "daemon", "Admin", *"abcdef"],
    "roles": [
        [],
        [None],
        ["Clerk"],
        ["clerk", "Nurse"],
        ["Nurse", "Nurse", None],
        ["Doctor", "Clerk"],
    ],
}
VALUE_POOLS_BY_TYPE = {
    "bigint": [1, 2],
    "int": [0, 1],
    "double": [1.5, 0.0, float("nan"), float("inf"), 1e-300],
    "string": TEXTS,
    "date": [date(1980, 1, 1), date(1990, 5, 6)],
    "timestamp_ntz": TIMES,
    "array<double>": [[], [0.5, None, -1.0]],
}
NULL_RATE = 0.1
HIGH_NULL_RATE = 0.25
SPARSE_COLUMNS = ("uuid", "drug_order", "address1", "city_village", "postal_code")
