"""A three-column target table for testing the sync without the freight schema."""

from haulview.defaults import CLOCK, WINDOW
from haulview.operators.changes import TargetLayout
from haulview.sources.schemas import LONG, TEXT, TIME, table_schema
from tests.support import ago, collect_rows_by_key, frame

NOTES_LAYOUT = TargetLayout(
    table_schema(id=LONG, created_at=TIME, text=TEXT), "id", "created_at"
)
YESTERDAY = ago(days=1)
LATER = ago(minutes=-15)
LATEST = ago(minutes=-30)


def make_note(row_id, text="x", created_at=YESTERDAY):
    return {"id": row_id, "created_at": created_at, "text": text}


def read_target_state(target):
    rows = collect_rows_by_key(target.read(), "id")
    return {
        key: (row["text"], row["synced_at"], row["deleted_at"])
        for key, row in rows.items()
    }
