"""Mappings from dimension tables to published columns.

Each function lists the fields that one source table contributes, for use with
``operators.joins.enrich``. The wide snapshot and the single-topic extracts share these lists.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulview.functions.columns import classify, compose_name
from haulview.operators.joins import CatalogLookup, Field, Lookup, keep_columns
from haulview.sources.tables import Tables


def request_fields(tables: Tables) -> list[Field]:
    """Return the ``requests`` fields, including status and carrier lookups."""
    return [
        {
            "fecha_solicitud": "created_at",
            "actualizacion_solicitud": "updated_at",
            "quien_recibe": "name_receives",
            "telefono_recibe": "phone_receives",
            "otro_recibe": "another_receives",
            "fecha_carga_solicitud": "loading_date",
            "flete": "freight",
            "valor_pago": "value_pay_to_driver",
            "peso": "load_weight",
            "unidades": "load_units",
            "rndc_remesa": "ingresoid_remesa",
            "rndc_manifiesto": "ingresoid_manifest",
            "seguridad_qr": "seguridadqr_manifest",
            "siniestrado": "sinister",
            "flete_exclusivo": "exclusive_fleet",
            "segundos_destino": "seconds_to_destiny",
            "tiene_auction": "has_auction",
            "tipo_operacion": "operation_type",
            "standby": "standby",
            "load_id": "load_id",
            "trip_id": "trip_id",
        },
        CatalogLookup(
            tables["requeststatuses"],
            "requeststatus_id",
            estado_solicitud="name",
            descripcion_estado="description",
        ),
        CatalogLookup(
            tables["transport_companies"],
            "transport_company_id",
            empresa_despacha="name",
        ),
    ]


def affiliation() -> Column:
    """Classify a vehicle as owned, affiliated or third-party from its two ownership flags.

    Evaluate this after the join, so requests without a vehicle also count as third-party.
    """
    is_owned = F.col("is_owner")
    rules = {"Propio": is_owned, "Afiliado": ~is_owned & (F.col("is_affiliate") == 1)}
    return classify(rules, default="Tercero")


OWNERSHIP_FLAGS = keep_columns("is_owner", "is_affiliate")


def vehicle_fields(tables: Tables) -> list[Field]:
    """Return the ``vehicles`` attributes and the flags that ``affiliation`` needs."""
    return [
        {"placa_vehiculo": "placa"},
        OWNERSHIP_FLAGS,
        CatalogLookup(tables["carmarks"], "carmark_id", marca_vehiculo="name"),
        CatalogLookup(tables["carlines"], "carline_id", modelo="value"),
        CatalogLookup(tables["carcolors"], "carcolor_id", color_vehiculo="name"),
        CatalogLookup(tables["cartypes"], "cartype_id", tipo_carroceria="name"),
    ]


def trailer_fields(tables: Tables) -> list[Field]:
    """Return the ``trailers`` attributes. The empty weight is free text and is not parsed."""
    return [
        {"placa_trailer": "placa"},
        CatalogLookup(tables["cartypes"], "cartype_id", tipo_trailer="name"),
        CatalogLookup(tables["trailermarks"], "trailermark_id", marca_trailer="name"),
        CatalogLookup(tables["carcolors"], "carcolor_id", color_trailer="name"),
        {
            "peso_vacio": "empty_weight",
            "modelo_trailer": "model",
            "numero_ejes": "num_axes",
        },
    ]


def owner_and_holder_fields(tables: Tables, suffix: str) -> list[Field]:
    """Return the owner and holder lookups for ``vehicles`` or ``trailers``.

    ``suffix`` is ``vehiculo`` or ``trailer``, respectively.
    """
    owner = {
        f"documento_propietario_{suffix}": "document",
        f"digito_propietario_{suffix}": "checkdigit",
        f"nombre_propietario_{suffix}": _given_names(),
        f"apellido_propietario_{suffix}": _surnames(),
    }
    holder = {
        f"documento_tenedor_{suffix}": "document",
        f"tenedor_{suffix}": _short_name(),
    }
    return [
        Lookup(tables["people"], "owner_id", owner),
        Lookup(tables["people"], "holder_id", holder),
    ]


def driver_fields(tables: Tables) -> list[Field]:
    """Return a truck driver's identity, address and contact fields from ``people``."""
    return [
        CatalogLookup(
            tables["doctypes"], "doctype_id", tipo_documento_conductor="name"
        ),
        {
            "documento_conductor": "document",
            "nombre_conductor": _given_names(),
            "apellido_conductor": _surnames(),
            "direccion_conductor": "address",
        },
        CatalogLookup(tables["cities"], "city_id", ciudad_conductor="name"),
        CatalogLookup(tables["departments"], "department_id", dpto_conductor="name"),
        {
            "telefono_conductor": "phone",
            "correo_conductor": "email",
            "contacto_emergencia": "emergency_contact_name",
            "telefono_emergencia": "emergency_contact_phone",
            "direccion_emergencia": "emergency_contact_address",
            "fecha_expedicion": "expedition_date",
            "fecha_vigencia": "due_date",
            "movil_referencia1": "referencephone1",
            "movil_referencia2": "referencephone2",
            "movil_referencia3": "referencephone3",
        },
    ]


def shipper_fields(tables: Tables) -> list[Field]:
    """Return the shipper's identity and contact fields from ``loadgenerators``."""
    return [
        {"generador_carga": _short_name()},
        CatalogLookup(tables["doctypes"], "doctype_id", tipo_identificacion="name"),
        {
            "documento": "document",
            "digito_verificacion": "checkdigit",
            "direccion_generador": "address",
            "telefono_generador": "phone",
            "movil_generador": "mobile",
        },
        CatalogLookup(tables["cities"], "city_id", ciudad_generador="name"),
        CatalogLookup(
            tables["departments"], "department_id", departamento_generador="name"
        ),
    ]


def booking_fields(tables: Tables) -> list[Field]:
    """Return the ``bookings`` fields: dates, prices, customer, business and requested vehicle."""
    return [
        {
            "reserva_booking": "id",
            "fecha_booking": "date",
            "fecha_reserva": "created_at",
            "flete_conductor": "freight_driver",
            "flete_empresa": "freight_company",
        },
        CatalogLookup(tables["bigcustomers"], "bigcustomer_id", cliente="name"),
        CatalogLookup(
            tables["businesses"],
            "business_id",
            {"descripcion_negocio": "description"},
            CatalogLookup(
                tables["businesstypes"], "businesstype_id", tipo_negocio="name"
            ),
        ),
        CatalogLookup(
            tables["carconfigs"],
            "carconfig_id",
            configuracion_vehiculo="description",
            capacidad_vehiculo="capacity",
            capacidad_maxima="maximum_weight",
        ),
        CatalogLookup(tables["cartypes"], "cartype_id", tipo_vehiculo="name"),
        CatalogLookup(tables["booking_types"], "booking_type_id", tipo_booking="name"),
        CatalogLookup(tables["sider_types"], "sider_type_id", tipo_sider="name"),
        CatalogLookup(
            tables["distribution_types"],
            "distribution_type_id",
            tipo_distribucion="name",
        ),
    ]


def payer_lookup(tables: Tables) -> Lookup:
    """Build the ``bookings`` lookup for the paying customer, who may differ from the shipper."""
    return Lookup(tables["loadgenerators"], "paga_id", cliente_paga=_short_name())


def route_names_lookup(tables: Tables) -> Lookup:
    """Build the ``bookings`` lookup for the path, origin city and destination city names."""
    city_lookups = [
        CatalogLookup(tables["cities"], "from_city_id", origen="name"),
        CatalogLookup(tables["cities"], "to_city_id", destino="name"),
    ]
    return route_lookup(tables, {"ruta": "name"}, city_lookups)


LANE_COLUMNS = ("from_city_id", "to_city_id")


def lane_lookup(tables: Tables) -> Lookup:
    """Build the ``bookings`` lookup for the route's origin and destination city ids."""
    return route_lookup(tables, {}, [keep_columns(*LANE_COLUMNS)])


def route_lookup(
    tables: Tables, path_fields: Field, route_fields: list[Field]
) -> Lookup:
    """Build the ``bookings`` lookup for fields of the booked path and its route."""
    route = CatalogLookup(tables["routes"], "route_id", *route_fields)
    path = CatalogLookup(tables["pathroutes"], "pathroute_id", path_fields, route)
    return CatalogLookup(tables["businessroutes"], "businessroute_id", path)


def _given_names() -> Column:
    return compose_name("name", "secondname")


def _surnames() -> Column:
    return compose_name("lastname", "lastname2")


def _short_name() -> Column:
    return compose_name("name", "lastname")
