"""Fixed status ids from the source system and the sort order of its event log."""

LOADING_FINISHED = 7
IN_TRANSIT = 10
DELIVERED = 13
CLOSED = 14
CANCELLED = 15

# Event status columns. The first is misspelled in the source schema.
OLD_STATUS = "requeststatatusold_id"
STATUS = "requeststatus_id"

# Events are ordered by timestamp. Ids increase in arrival order and break ties.
EVENT_ORDER = ("created_at", "id")
