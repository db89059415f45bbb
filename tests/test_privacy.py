"""Tests for the pseudonymized export. The secret, personal data and comments are synthetic."""

import csv
import hmac
import json
from collections import Counter

import pytest

from haulview.defaults import WINDOW
from haulview.plans.privacy import (
    DOCUMENT_COLUMNS,
    HISTORY_COLUMN,
    ROLES,
    ExportSettings,
    pseudonymized_export,
    write_pseudonymized,
)
from haulview.plans.schema import KEY, SNAPSHOT
from haulview.plans.snapshot import request_snapshot
from tests.scenario import build_four_request_scenario
from tests.support import collect_rows_by_key, plans_written, write_source_tables

SECRET = "made-up-secret"


def test_pseudonyms_map_one_to_one_to_document_numbers(spark, awkward_folder):
    snapshot_rows = collect_rows_by_key(request_snapshot(spark, awkward_folder), KEY)
    exported_rows = collect_rows_by_key(
        pseudonymized_export(spark, awkward_folder), KEY
    )
    assert exported_rows.keys() == snapshot_rows.keys()
    pairs = {(None, None)}
    for key, row in exported_rows.items():
        documents = [snapshot_rows[key][name] for name in DOCUMENT_COLUMNS]
        pairs |= set(zip(documents, (row[role] for role in ROLES), strict=True))
        events = json.loads(snapshot_rows[key][HISTORY_COLUMN] or "null")
        comments = [event.pop("comentario") for event in events or []]
        assert json.loads(row[HISTORY_COLUMN] or "null") == events
        assert row["removed_comments"] == len(comments) - comments.count(None)
        assert row["distinct_people"] == len(set(documents) - {None})
    assert (
        {len(set(values)) for values in zip(*pairs, strict=True)} == {len(pairs)} != {1}
    )


def test_export_excludes_pii_and_plans_do_not_leak_secret(spark, tmp_path):
    tables = build_four_request_scenario()
    tables["requests"][0] |= {"name_receives": "Recipient", "phone_receives": "5550100"}
    tables["status_events"][0]["comment"] = "Call Juan"
    settings = ExportSettings(
        write_source_tables(tmp_path, **tables), tmp_path / "out", WINDOW, SECRET
    )
    with plans_written() as plans:
        row = collect_rows_by_key(write_pseudonymized(spark, settings), KEY)[2001]

    pii_values = [
        "Juan",
        "Perez",
        "Hilda",
        "Oscar",
        "Vega",
        "1020304050",
        "Recipient",
        "5550100",
    ]
    assert not [value for value in pii_values if value in str(row)]
    assert SECRET not in "".join([*plans, repr(settings)])
    assert (
        row[DOCUMENT_COLUMNS[0]]
        == hmac.digest(SECRET.encode(), b"1020304050", "sha256").hex()
    )
    assert (row["placa_vehiculo"], row["flete"]) == ("ABC123", 5_000_000)

    _, *column_treatments = csv.reader(
        (tmp_path / "out" / "treatments.csv").read_text().splitlines()
    )
    assert [name for name, _ in column_treatments] == SNAPSHOT.names
    assert Counter(treatment for _, treatment in column_treatments) == {
        "kept": 87,
        "left out": 26,
        "pseudonym": 5,
        "without comments": 1,
    }
    assert [*row][:-1] == [
        name for name, treatment in column_treatments if treatment != "left out"
    ]


@pytest.mark.parametrize("missing", ["window", "secret"])
def test_missing_export_setting_fails_fast(missing):
    with pytest.raises(ValueError, match=missing):
        ExportSettings(
            "tables", "out", **{"window": WINDOW, "secret": SECRET, missing: None}
        )
