"""Layouts of the target tables maintained by the freight jobs."""

from haulview.operators.changes import TargetLayout
from haulview.operators.constraints import MaxLength, NotNull
from haulview.plans.schema import CREATED_AT, KEY, MAX_PLATE_LENGTH, SNAPSHOT
from haulview.sources.schemas import REQUEST_POLLS, REQUESTS

PLATE_RULES = {
    "vehicle_plate_too_long": MaxLength("placa_vehiculo", MAX_PLATE_LENGTH),
    "trailer_plate_too_long": MaxLength("placa_trailer", MAX_PLATE_LENGTH),
}

# The published table: 119 business columns, queried by date, status, customer and plate.
WIDE_LAYOUT = TargetLayout(
    SNAPSHOT,
    key=KEY,
    created_at=CREATED_AT,
    surrogate_id="id",
    synced_at="sincronizado_at",
    rules={"undated": NotNull(CREATED_AT), **PLATE_RULES},
    sort_by=("estado_solicitud", "cliente", "placa_vehiculo"),
    point_lookups=(KEY, "placa_vehiculo"),
    json_columns=("eventos_detalle",),
)

# A replica of the requests table.
REQUEST_LAYOUT = TargetLayout(
    REQUESTS, key="id", created_at="created_at", sort_by=("id",)
)

# The same replica, versioned by poll time because polls may arrive out of order.
POLL_LAYOUT = TargetLayout(
    REQUEST_POLLS,
    key="id",
    created_at="created_at",
    version="polled_at",
    sort_by=("id",),
)
