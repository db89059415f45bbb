"""Source table schemas. Names and spellings match the source database."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(38, 6)


def table_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


REQUESTS = table_schema(
    id=LONG,
    created_at=TIME,
    updated_at=TIME,
    booking_id=LONG,
    requeststatus_id=LONG,
    driver_id=LONG,
    vehicle_id=LONG,
    trailer_id=LONG,
    loadgenerator_id=LONG,
    transport_company_id=LONG,
    name_receives=TEXT,
    phone_receives=TEXT,
    another_receives=FLAG,
    loading_date=TIME,
    freight=LONG,
    value_pay_to_driver=DecimalType(10, 2),
    load_weight=INT,
    load_units=INT,
    ingresoid_remesa=TEXT,
    ingresoid_manifest=TEXT,
    seguridadqr_manifest=TEXT,
    sinister=FLAG,
    standby=INT,
    exclusive_fleet=FLAG,
    seconds_to_destiny=LONG,
    has_auction=FLAG,
    load_id=LONG,
    trip_id=LONG,
    operation_type=TEXT,
)

STATUS_EVENTS = table_schema(
    id=LONG,
    request_id=LONG,
    requeststatatusold_id=LONG,
    requeststatus_id=LONG,
    created_at=TIME,
    comment=TEXT,
)

DELIVERIES = table_schema(
    id=LONG, request_id=LONG, accomplished=FLAG, annulled=FLAG, date_comply=TIME
)

REQUEST_POLLS = table_schema(REQUESTS, polled_at=TIME)

SYNC_RUNS = table_schema(
    run_id=TEXT,
    target_name=TEXT,
    started_at=TIME,
    finished_at=TIME,
    success=FLAG,
    rows_read=LONG,
    inserted=LONG,
    updated=LONG,
    skipped=LONG,
    obsolete=LONG,
    error_text=TEXT,
)

# Transaction and sync state tables. They grow with business volume.
FACT_SCHEMAS = {
    "requests": REQUESTS,
    "status_events": STATUS_EVENTS,
    "bookings": table_schema(
        id=LONG,
        bigcustomer_id=LONG,
        business_id=LONG,
        businessroute_id=LONG,
        carconfig_id=LONG,
        cartype_id=LONG,
        sider_type_id=LONG,
        booking_type_id=LONG,
        distribution_type_id=LONG,
        paga_id=LONG,
        date=TIME,
        created_at=TIME,
        freight_driver=MONEY,
        freight_company=MONEY,
    ),
    "booking_addresses": table_schema(
        id=LONG,
        booking_id=LONG,
        address_id=LONG,
        load_address=FLAG,
        unload_address=FLAG,
    ),
    "consecutive_ministries": table_schema(
        id=LONG, request_id=LONG, consecutive_manifest=LONG, consecutive_remesa=LONG
    ),
    "comply_destinations": DELIVERIES,
    "liquidations": table_schema(
        id=LONG,
        request_id=LONG,
        consecutive=LONG,
        advance=LONG,
        balance=LONG,
        deductions=LONG,
        agreed_value_to_pay_driver=LONG,
        was_paid=FLAG,
        legalized=FLAG,
        date_annulled=TIME,
    ),
    "request_polls": REQUEST_POLLS,
    "stored_requests": table_schema(
        REQUESTS, surrogate_id=LONG, deleted_at=TIME, synced_at=TIME
    ),
    "sync_runs": SYNC_RUNS,
}

# Child tables with zero or more rows per ``request_id``.
REQUEST_CHILDREN = (
    "status_events",
    "consecutive_ministries",
    "comply_destinations",
    "liquidations",
)

_PARTY = table_schema(
    id=LONG,
    doctype_id=LONG,
    document=LONG,
    checkdigit=INT,
    name=TEXT,
    lastname=TEXT,
    address=TEXT,
    phone=TEXT,
    city_id=LONG,
    department_id=LONG,
)
_UNIT = table_schema(
    id=LONG,
    placa=TEXT,
    cartype_id=LONG,
    carcolor_id=LONG,
    owner_id=LONG,
    holder_id=LONG,
)

# Dimensions that grow with business volume: people, shippers and their equipment.
REGISTRY_SCHEMAS = {
    "people": table_schema(
        _PARTY,
        secondname=TEXT,
        lastname2=TEXT,
        email=TEXT,
        emergency_contact_name=TEXT,
        emergency_contact_phone=TEXT,
        emergency_contact_address=TEXT,
        expedition_date=DATE,
        due_date=DATE,
        referencephone1=LONG,
        referencephone2=LONG,
        referencephone3=LONG,
    ),
    "loadgenerators": table_schema(_PARTY, mobile=TEXT),
    "vehicles": table_schema(
        _UNIT, carmark_id=LONG, carline_id=LONG, is_owner=FLAG, is_affiliate=INT
    ),
    "trailers": table_schema(
        _UNIT, trailermark_id=LONG, empty_weight=TEXT, model=INT, num_axes=INT
    ),
}

_ID_NAME_SCHEMA = table_schema(id=LONG, name=TEXT)
_ID_VALUE_SCHEMA = table_schema(id=LONG, value=TEXT)

# Small lookup tables.
CATALOG_SCHEMAS = {
    "addresses": _ID_NAME_SCHEMA,
    "bigcustomers": _ID_NAME_SCHEMA,
    "booking_types": _ID_NAME_SCHEMA,
    "businesses": table_schema(id=LONG, description=TEXT, businesstype_id=LONG),
    "businessproducts": table_schema(
        id=LONG, business_id=LONG, description=TEXT, productcode_id=LONG, status=FLAG
    ),
    "businessroutes": table_schema(id=LONG, pathroute_id=LONG),
    "businesstypes": _ID_NAME_SCHEMA,
    "carcolors": _ID_NAME_SCHEMA,
    "carconfigs": table_schema(
        id=LONG, description=TEXT, capacity=INT, maximum_weight=INT
    ),
    "carlines": _ID_VALUE_SCHEMA,
    "carmarks": _ID_NAME_SCHEMA,
    "cartypes": _ID_NAME_SCHEMA,
    "cities": _ID_NAME_SCHEMA,
    "departments": _ID_NAME_SCHEMA,
    "distribution_types": _ID_NAME_SCHEMA,
    "doctypes": _ID_NAME_SCHEMA,
    "pathroutes": table_schema(_ID_NAME_SCHEMA, route_id=LONG),
    "productcodes": _ID_VALUE_SCHEMA,
    "requeststatuses": table_schema(_ID_NAME_SCHEMA, description=TEXT),
    "routes": table_schema(id=LONG, from_city_id=LONG, to_city_id=LONG),
    "sider_types": _ID_NAME_SCHEMA,
    "trailermarks": _ID_NAME_SCHEMA,
    "transport_companies": _ID_NAME_SCHEMA,
}

SCHEMAS = FACT_SCHEMAS | REGISTRY_SCHEMAS | CATALOG_SCHEMAS

# Parquet sources union each group of dimensions into one table, with ``kind`` as the discriminator.
UNION_TABLES = {"registry": REGISTRY_SCHEMAS, "lookups": CATALOG_SCHEMAS}
UNION_TABLE_SCHEMAS = {
    name: table_schema(
        kind=TEXT, **{c.name: c.dataType for schema in schemas.values() for c in schema}
    )
    for name, schemas in UNION_TABLES.items()
}
