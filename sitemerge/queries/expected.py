"""DuckDB reference queries that define the expected output of the built-in jobs for an extract.

The queries in ``sql/`` are written for clarity, not for scale, and share no logic with the Spark
code. The tests compare each job's output with that of its reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files

from sitemerge.schema import ENTITIES, TABLE_BY_ENTITY, TABLES

_SQL_FOLDER = files(__package__) / "sql"
_MERGE_BY_UUID_PATTERN = re.compile(r"\{merge_by_uuid (\w+) into (\w+)\}")
_JOB_REFERENCE_PATTERN = re.compile(r"\{job ([\w/]+)\}")
_EACH_TABLE_PATTERN = re.compile(r"\{each table:([^}]+)\}")
_FOR_EACH_PATTERN = re.compile(r"\{for ([\w\s]+):([^}]+)\}")
_MERGED_DATABASE_PLACEHOLDER = "{merged_database}"
_EMPTY_UNIFIED_PERSONS_CTE = (
    "folded_before (old_id, new_id) AS (SELECT 0::BIGINT, 0::BIGINT WHERE false)"
)


def list_jobs_with_sql() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def expected_sql(job_name: str) -> str:
    """Load and render a job's reference query. ``{job other}`` expands to another job's query.

    A job that merges tables other than the input tables redefines them, optionally with ``{each table: ...}``,
    and uses ``{merged_database}`` to mark where the shared CTEs are inserted.
    """
    statement = _FOR_EACH_PATTERN.sub(
        _expand_for_each,
        _load_job_sql(job_name).replace(
            "{for entities:", f"{{for {' '.join(ENTITIES)}:"
        ),
    )
    statement = _EACH_TABLE_PATTERN.sub(
        lambda use: ",".join(use[1].replace("$name", name) for name in TABLES),
        statement,
    )
    if _MERGED_DATABASE_PLACEHOLDER not in statement:
        return prepend_shared_ctes(statement)
    return f"WITH {_EMPTY_UNIFIED_PERSONS_CTE}\nFROM (\n{statement.replace(_MERGED_DATABASE_PLACEHOLDER, _build_shared_ctes())}\n)"


def _load_job_sql(job_name: str) -> str:
    return _JOB_REFERENCE_PATTERN.sub(
        lambda use: _load_job_sql(use[1]), (_SQL_FOLDER / f"{job_name}.sql").read_text()
    )


def _expand_for_each(use: re.Match) -> str:
    """Expand ``{for a b: query}`` into a UNION ALL of the query with each name substituted for ``$name``."""
    return "\nUNION ALL ".join(use[2].replace("$name", name) for name in use[1].split())


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement.

    These are ``all_<entity>``, ``site_<entity>`` and ``central_<entity>``, which contain the deduplicated
    input rows with an ``id`` column; ``given_rows``, which contains the keys of those rows; and the
    CTEs defined in ``sql/shared/merged_database.sql``.
    """
    return f"WITH {_EMPTY_UNIFIED_PERSONS_CTE},\n{_build_shared_ctes()}\nSELECT * FROM (\n{statement}\n)"


def _build_shared_ctes() -> str:
    merge_template = (_SQL_FOLDER / "shared" / "merge_by_uuid.sql").read_text().strip()
    merge_ctes = _MERGE_BY_UUID_PATTERN.sub(
        lambda use: merge_template.format(
            entity=use[1], result=use[2], id_column=TABLE_BY_ENTITY[use[1]].id_column
        ),
        (_SQL_FOLDER / "shared" / "merged_database.sql").read_text(),
    )
    return f"{_build_input_ctes()},\n{merge_ctes}"


def _build_input_ctes() -> str:
    ctes, key_queries = [], []
    for entity, table in TABLE_BY_ENTITY.items():
        entity_filter = f"entity = '{entity}'" if table.is_shared else "true"
        ctes += [
            f"all_{entity} AS (SELECT DISTINCT {table.id_column} AS id, * FROM {table.name} WHERE {entity_filter})",
            f"site_{entity} AS (SELECT * FROM all_{entity} WHERE site <> 'central')",
            f"central_{entity} AS (SELECT * FROM all_{entity} WHERE site = 'central')",
        ]
        uuid_expr = "uuid" if "uuid" in table.columns else "NULL"
        key_queries.append(
            f"SELECT '{entity}' AS entity, site, id, {uuid_expr} AS uuid FROM all_{entity}"
        )
    return ",\n".join([*ctes, f"given_rows AS ({' UNION ALL '.join(key_queries)})"])
