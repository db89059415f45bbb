"""Pseudonymized snapshot exports for analysts who must not see personal data (PII)."""

import secrets
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulview import defaults
from haulview.functions.json_text import json_text, parse_json_text
from haulview.functions.pseudonyms import pseudonym
from haulview.functions.times import TimeWindow
from haulview.plans import dimensions
from haulview.plans.schema import CREATED_AT, EVENT_RECORD, KEY, SNAPSHOT
from haulview.plans.snapshot import request_snapshot
from haulview.sources.files import Folder
from haulview.sources.scratch import Workspace, output_folder, write_table
from haulview.sources.tables import Source, Tables, open_source

# Roles a person can have. The column ``documento_<role>`` holds their identity document number.
ROLES = (
    "conductor",
    "propietario_vehiculo",
    "tenedor_vehiculo",
    "propietario_trailer",
    "tenedor_trailer",
)
DOCUMENT_COLUMNS = tuple(f"documento_{role}" for role in ROLES)
RECIPIENT_COLUMNS = ("quien_recibe", "telefono_recibe")
HISTORY_COLUMN = "eventos_detalle"

KEPT = "kept"
EXCLUDED = "left out"
PSEUDONYM = "pseudonym"
WITHOUT_COMMENTS = "without comments"


@dataclass(frozen=True)
class ExportSettings:
    """Export configuration. Fails fast on missing settings and omits the secret from its repr."""

    source: Source
    output_dir: str
    window: TimeWindow
    secret: str = field(repr=False)

    def __post_init__(self) -> None:
        if missing := [
            name for name, value in vars(self).items() if value in (None, "")
        ]:
            raise ValueError(f"missing settings: {', '.join(missing)}")


def get_column_treatments(tables: Tables) -> dict[str, str]:
    """Map each snapshot column to its privacy treatment. All columns from ``people`` are PII."""
    ownership_fields = (
        dimensions.owner_and_holder_fields(tables, suffix)
        for suffix in ("vehiculo", "trailer")
    )
    pii_columns = (
        name
        for fields in sum(ownership_fields, dimensions.driver_fields(tables))
        for name in fields
    )
    return (
        dict.fromkeys(SNAPSHOT.names, KEPT)
        | dict.fromkeys([*pii_columns, *RECIPIENT_COLUMNS], EXCLUDED)
        | dict.fromkeys(DOCUMENT_COLUMNS, PSEUDONYM)
        | {HISTORY_COLUMN: WITHOUT_COMMENTS}
    )


def write_pseudonymized(spark: SparkSession, settings: ExportSettings) -> DataFrame:
    """Write the window's treated wide rows to ``rows``, and ``treatments.csv`` beside them.

    Each row also tells its number of ``removed_comments``. Returns the rows as they are stored.
    """
    tables = open_source(spark, settings.source)
    output = Folder(spark, settings.output_dir)
    treatments = get_column_treatments(tables)
    with Workspace(spark) as workspace:
        snapshot = request_snapshot(
            spark, tables, settings.window, workspace.materialize
        )
        masking_exprs = {
            name: pseudonym(name, settings.secret) for name in DOCUMENT_COLUMNS
        } | {
            HISTORY_COLUMN: json_text(
                F.transform(
                    HISTORY_COLUMN, lambda event: event.dropFields("comentario")
                )
            ),
            "removed_comments": F.expr(
                f"bigint(size(array_compact({HISTORY_COLUMN}.comentario)))"
            ),
        }
        pseudonymized = (
            snapshot.drop(
                *(
                    name
                    for name, treatment in treatments.items()
                    if treatment == EXCLUDED
                )
            )
            .withColumn(
                HISTORY_COLUMN, parse_json_text(HISTORY_COLUMN, ArrayType(EVENT_RECORD))
            )
            .withColumns(masking_exprs)
            .withColumn("removed_comments", F.greatest("removed_comments", F.lit(0)))
        )
        exported = write_table(pseudonymized, output.child("rows"))
    csv_rows = [("column", "treatment"), *treatments.items()]
    output.write_text(
        "treatments.csv", "".join(f"{name},{value}\n" for name, value in csv_rows)
    )
    return exported


def pseudonymized_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    window: TimeWindow = defaults.WINDOW,
) -> DataFrame:
    """Write a one-off export and return each row's pseudonyms and event history.

    The secret is randomly generated and discarded, so pseudonyms cannot be linked across exports.
    For linkable exports, call ``write_pseudonymized`` with the same secret each time.
    """
    output_dir = output_folder(spark, output_dir, "pseudonymized")
    settings = ExportSettings(source, output_dir, window, secrets.token_hex())
    exported = write_pseudonymized(spark, settings)
    distinct_people = F.size(
        F.array_distinct(F.array_compact(F.array(*DOCUMENT_COLUMNS)))
    )
    return exported.select(
        KEY,
        CREATED_AT,
        *(
            F.col(document_col).alias(role)
            for role, document_col in zip(ROLES, DOCUMENT_COLUMNS, strict=True)
        ),
        distinct_people.cast("long").alias("distinct_people"),
        HISTORY_COLUMN,
        "removed_comments",
    )
