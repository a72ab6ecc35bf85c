"""Read and write CSV dumps of a table, with one ``site=<name>`` partition directory per site.

Files have a header and all table columns except ``site``. An empty field is null and ``""`` is an
empty string; embedded quotes are doubled, and backslashes are literal. Because fields may be
multiline, files are not splittable across tasks, so a large site should deliver many files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.encoding import as_text, from_text
from sitemerge.operators.frames import drop_duplicates_by_key, union_all
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import run_parallel
from sitemerge.schema import TEXT, Table
from sitemerge.sources.store import Store

RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading dumps: the site of each input record, the typed rows and the quarantined records."""

    records: DataFrame
    rows: DataFrame
    quarantine: DataFrame

    def counts(self, text_column: str | None = None) -> DataFrame:
        """Count the records read, quarantined, dropped as duplicates and loaded for each site.

        If ``text_column`` is given, also count its nulls, empty strings and characters in the loaded rows. A site
        can reconcile these against its own database to verify that quoting and encoding caused no data loss.
        """
        text_metrics = []
        if text_column:
            text_metrics = [
                f"count_if(stage = 'loaded' AND {text_column} IS NULL) AS null_texts",
                f"count_if({text_column} = '') AS empty_texts",
                f"coalesce(sum(length({text_column})), 0) AS text_chars",
            ]
        stage_dfs = {
            "read": self.records,
            "quarantined": self.quarantine.select("site"),
            "loaded": self.rows,
        }
        tagged_df = union_all(
            df.withColumn("stage", F.lit(stage)) for stage, df in stage_dfs.items()
        )
        read_count, quarantined_count, loaded_count = (
            F.count_if(F.col("stage") == stage) for stage in stage_dfs
        )
        return tagged_df.groupBy("site").agg(
            read_count.alias("records_read"),
            quarantined_count.alias("quarantined"),
            (read_count - quarantined_count - loaded_count).alias("repeats_dropped"),
            loaded_count.alias("loaded"),
            *map(F.expr, text_metrics),
        )


def write_dumps(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as CSV dumps partitioned by ``site``. The output directory must not already exist."""
    string_df = df.select(
        *(as_text(F.col(column), dtype).alias(column) for column, dtype in df.dtypes)
    )
    string_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    ).partitionBy("site").csv(output_dir)


def load_dumps(input_dir: str, table: Table, store: Store) -> LoadResult:
    """Publish a table's dumps as typed, deduplicated rows partitioned by site.

    A record is quarantined, with its site, raw text and reason, if it has the wrong number of fields,
    a missing id, or a value that is invalid for the declared type. The load fails if a file's header
    does not match the schema. Once all tables are loaded, the store can be read as an extract.
    """
    table = Table(table.name, {**table.columns, "site": TEXT})
    parsed_df = materialize(_parse_dumps(store, input_dir, table), "dumps")
    row_key = [table.id_column, "site", *(["entity"] if table.is_shared else [])]
    valid_df = drop_duplicates_by_key(
        parsed_df.filter("reason IS NULL").select(*table.columns), row_key
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").select(
        "site", "reason", "record"
    )
    staging = store.staging()
    valid_dataset, quarantine_dataset = run_parallel(
        store.spark,
        lambda: staging.write(table.file_name, valid_df, partition_by=["site"]),
        lambda: staging.write(f"quarantine/{table.name}", invalid_df),
    )
    staging.publish([valid_dataset, quarantine_dataset])
    return LoadResult(
        parsed_df.select("site"),
        store.read(valid_dataset).select(*table.columns),
        store.read(quarantine_dataset),
    )


def _parse_dumps(store: Store, input_dir: str, table: Table) -> DataFrame:
    """Parse all records into typed columns, populating ``reason`` and the raw ``record`` for invalid ones."""
    fields = {
        column: dtype for column, dtype in table.columns.items() if column != "site"
    }
    raw_df = (
        store.spark.read.schema(
            ", ".join(f"{column} string" for column in [*fields, "unparsed", "site"])
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="unparsed",
        )
        # Empty fields are null regardless of nullValue. Override the default so that "" is not also read as null.
        .option("nullValue", uuid.uuid4().hex)
        .csv(input_dir)
    )
    typed_names = {
        column: f"{column}_typed" for column, dtype in fields.items() if dtype != TEXT
    }
    rejection_reason = F.coalesce(
        F.when(F.col("unparsed").isNotNull(), "wrong number of fields"),
        F.when(F.col(table.id_column).isNull(), f"{table.id_column} is missing"),
        *(
            F.when(
                F.col(column).isNotNull() & F.col(typed_name).isNull(),
                f"{column} is not a valid {fields[column]}",
            )
            for column, typed_name in typed_names.items()
        ),
    )
    raw_record = F.when(
        F.col("reason").isNotNull(),
        F.coalesce("unparsed", F.to_json(F.struct(*fields))),
    )
    return (
        raw_df.withColumns(
            {
                typed_name: from_text(F.col(column), fields[column])
                for column, typed_name in typed_names.items()
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumn("record", raw_record)
        .selectExpr(
            *(
                f"{typed_names.get(column, column)} AS {column}"
                for column in table.columns
            ),
            "reason",
            "record",
        )
    )
