"""Text dumps load losslessly, and invalid records are quarantined."""

import itertools
import json
from datetime import datetime

import pytest

from sitemerge.schema import FACILITY, OBS, Table
from sitemerge.sources.dumps import load_dumps, write_dumps
from sitemerge.sources.extracts import Extract
from tests.support import assert_rows_equal, make_row, write_extract

NOTE_TABLE = Table(
    "note",
    {
        "note_id": "bigint",
        "site": "string",
        "written": "timestamp_ntz",
        "text": "string",
    },
)


def write_dump_folder(tmp_path, content: str) -> str:
    (tmp_path / "dumps" / "site=007").mkdir(parents=True)
    (tmp_path / "dumps" / "site=007" / "notes.csv").write_bytes(content.encode())
    return str(tmp_path / "dumps")


def test_loads_facilities_from_single_database_dump(spark, tmp_path, store):
    load_dumps(
        write_dump_folder(tmp_path, "location_id,name\n4,Main clinic \n"),
        FACILITY,
        store,
    )
    assert_rows_equal(Extract(spark, store.root).facilities(), [(4, "Main clinic ")])


def test_round_trip_preserves_arbitrary_text(spark, tmp_path, store):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "\ufeff",
        "#",
        "x",
        "😀",
    ]
    texts = [
        None,
        "NULL",
        "\\N",
        "long " * 20_000,
        *sorted({"".join(parts) for parts in itertools.product(fragments, repeat=3)}),
    ]
    observations = [
        make_row("a", obs_id, value_text=text, uuid=text)
        for obs_id, text in enumerate(texts)
    ]
    obs_df = Extract(
        spark, write_extract(tmp_path / "extract", obs=observations)
    ).table(OBS)
    write_dumps(obs_df, str(tmp_path / "dumps"))
    result = load_dumps(str(tmp_path / "dumps"), OBS, store)
    assert_rows_equal(result.rows, obs_df)
    assert_rows_equal(
        result.counts("value_text"),
        [("a", len(texts), 0, 0, len(texts), 1, 1, sum(map(len, texts[1:])))],
    )


def test_quarantines_invalid_records_with_reason(tmp_path, store):
    # The malformed records are synthetic.
    lines = [
        "note_id,written,text",
        '1,2024-05-06 07:08:09,"a, ""b"""',
        '1,2024-05-06 07:08:09,"a, ""b"""',
        "2,0000-00-00 00:00:00,zero date",
        "three,,not a number",
        ",,no id",
        "5,,one,too many",
        "6,",
    ]
    result = load_dumps(
        write_dump_folder(tmp_path, "\n".join(lines)), NOTE_TABLE, store
    )
    assert_rows_equal(
        result.rows, [(1, "007", datetime(2024, 5, 6, 7, 8, 9), 'a, "b"')]
    )
    assert_rows_equal(result.counts(), [("007", 7, 5, 1, 1)])
    records_by_reason = {row.reason: row.record for row in result.quarantine.collect()}
    assert (
        json.loads(records_by_reason.pop("written is not a valid timestamp_ntz"))[
            "written"
        ]
        == "0000-00-00 00:00:00"
    )
    assert set(records_by_reason) == {
        "note_id is not a valid bigint",
        "note_id is missing",
        "wrong number of fields",
    }


def test_rejects_dump_with_mismatched_header(tmp_path, store):
    with pytest.raises(Exception, match="header does not conform"):
        load_dumps(
            write_dump_folder(tmp_path, "note_id,text,written\n1,,\n"),
            NOTE_TABLE,
            store,
        )
    assert store.version_numbers() == []
