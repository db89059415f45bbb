"""Tests for schema migrations that add columns to an existing target table."""

import pytest

from haulview.defaults import CLOCK, WINDOW
from haulview.plain_sql import load_job_statement
from haulview.sync.migrations import migrate_target_schema
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    write_source_tables,
)


def test_migration_matches_reference_sql_and_preserves_surrogate_ids(spark, folder):
    rows = collect_rows(migrate_target_schema(spark, folder))
    surrogate_ids = {row["id"]: row.pop("surrogate_id") for row in rows}
    assert_same_rows(
        rows, run_duckdb_query(folder, load_job_statement(migrate_target_schema))
    )
    existing_rows = run_duckdb_query(
        folder, "SELECT id, surrogate_id FROM stored_requests"
    )
    assert all(surrogate_ids[row["id"]] == row["surrogate_id"] for row in existing_rows)
    assert len(set(surrogate_ids.values())) == len(rows)
