"""Test data with four requests that together cover every table. All names and numbers are synthetic.

Request 2001 is fully populated, 2002 has only its initial event, 2003 has two loading sites, and
2004 shares a booking with 2001 and has a valid filing followed by one with null values.
"""

from datetime import date
from decimal import Decimal

from tests.support import ago


def make_catalog_rows(*names: str, column: str = "name") -> list[dict]:
    return [{"id": row_id, column: name} for row_id, name in enumerate(names, 1)]


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_four_request_scenario() -> dict[str, list[dict]]:
    return (
        _build_catalog_tables()
        | _build_registry_tables()
        | _build_booking_tables()
        | _build_request_tables()
        | _build_child_tables()
    )


def _build_catalog_tables() -> dict[str, list[dict]]:
    return {
        "requeststatuses": table(
            "id name",
            (1, "Creado"),
            (7, "Fin de Cargue"),
            (10, "En transito"),
            (15, "Anulado"),
        ),
        "cities": make_catalog_rows("Bogota", "Medellin"),
        "routes": table("id from_city_id to_city_id", (1, 1, 2)),
        "pathroutes": table("id name route_id", (1, "BOG-MED", 1)),
        "businessroutes": table("id pathroute_id", (1, 1)),
        "bigcustomers": make_catalog_rows("Cliente Demo S.A."),
        "productcodes": make_catalog_rows("COD-001", column="value"),
        "businessproducts": table(
            "id business_id productcode_id status", (1, 1, 1, True)
        ),
        "cartypes": make_catalog_rows("Planchon", "Furgon", "Estacas"),
        "addresses": make_catalog_rows(
            "Planta Fusagasuga",
            "Bodega Cali",
            "Planta Girardot",
            "Planta Facatativa",
            "Bodega Unica",
        ),
    }


def _build_registry_tables() -> dict[str, list[dict]]:
    return {
        "people": table(
            "id document name secondname lastname lastname2 due_date",
            (401, 1020304050, "Juan", "Carlos", "Perez", "Gomez", date(2030, 1, 1)),
            (402, 2, "Ana", None, "Rios", None, None),
            (403, 3, "Hilda", None, "Mora", None, None),
            (404, 4, "Oscar", None, "Paz", None, None),
            (405, 5, "Rosa", None, "Vega", None, None),
        ),
        "loadgenerators": table(
            "id name lastname", (1, "Carga", "Uno"), (2, "Paga", None)
        ),
        "vehicles": table(
            "id placa cartype_id is_owner owner_id holder_id",
            (501, "ABC123", 2, True, 402, 403),
        ),
        "trailers": table(
            "id placa cartype_id empty_weight owner_id holder_id",
            (601, "R99999", 3, "2.5 Ton", 404, 405),
        ),
    }


def _build_booking_tables() -> dict[str, list[dict]]:
    foreign_keys = dict.fromkeys(
        ["bigcustomer_id", "business_id", "businessroute_id", "cartype_id"], 1
    )
    prices = {
        "freight_driver": Decimal("150000.50"),
        "freight_company": Decimal("200000.75"),
    }
    return {
        "bookings": [
            {"id": n, "paga_id": 2, **foreign_keys, **prices} for n in (3001, 3003)
        ],
        "booking_addresses": table(
            "id booking_id address_id load_address unload_address",
            (1, 3001, 1, True, False),
            (2, 3001, 2, False, True),
            (3, 3003, 3, True, False),
            (4, 3003, 4, True, False),
            (5, 3003, 5, False, True),
        ),
    }


def _build_request_tables() -> dict[str, list[dict]]:
    requests = table(
        "id created_at booking_id requeststatus_id",
        (2001, ago(hours=24), 3001, 10),
        (2002, ago(hours=2), None, 1),
        (2003, ago(hours=72), 3003, 7),
        (2004, ago(hours=96), 3001, 10),
    )
    requests[0] |= {
        "driver_id": 401,
        "vehicle_id": 501,
        "trailer_id": 601,
        "loadgenerator_id": 1,
    }
    requests[0] |= {"freight": 5_000_000, "value_pay_to_driver": Decimal("1234567.89")}
    requests[0] |= {"standby": 2, "another_receives": True}
    return {"requests": requests}


def _build_child_tables() -> dict[str, list[dict]]:
    return {
        "status_events": table(
            "id request_id requeststatatusold_id requeststatus_id created_at",
            (1, 2001, None, 1, ago(hours=24)),
            (2, 2001, 1, 7, ago(hours=20)),
            (3, 2001, 7, 10, ago(hours=12)),
            (4, 2002, None, 1, ago(hours=2)),
            (5, 2003, None, 1, ago(hours=72)),
            (6, 2003, 1, 7, ago(hours=68)),
            (7, 2004, None, 1, ago(hours=96)),
        ),
        "consecutive_ministries": table(
            "id request_id consecutive_manifest consecutive_remesa",
            (1, 2001, 10001, 20001),
            (10, 2004, 30001, 40001),
            (11, 2004, None, None),
        ),
        "comply_destinations": table(
            "id request_id accomplished annulled date_comply",
            (1, 2001, True, False, ago(hours=10)),
            (2, 2001, True, False, ago(hours=9)),
        ),
        "liquidations": table(
            "id request_id consecutive advance balance deductions was_paid legalized",
            (1, 2001, 555, 100_000, 50_000, 5000, True, True),
        ),
    }
