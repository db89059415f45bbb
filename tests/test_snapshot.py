"""Snapshot tests: expected values, parity with the per-topic SQL, and JSON normalization."""

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from haulview.functions.times import TimeWindow
from haulview.plain_sql import load_job_statement
from haulview.plans import rollups, topics
from haulview.plans.event_log import normalize_json_comments
from haulview.plans.schema import KEY, SNAPSHOT
from haulview.plans.snapshot import analyst_report, request_snapshot
from tests.scenario import build_four_request_scenario
from tests.support import (
    NO_AUTO_BROADCAST,
    ago,
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    run_duckdb_query,
    settings,
    write_source_tables,
)

EXAMPLES = {
    2001: {
        "documento_conductor": 1020304050,
        "nombre_conductor": "Juan Carlos",
        "apellido_conductor": "Perez Gomez",
        "nombre_propietario_vehiculo": "Ana ",
        "nombre_propietario_trailer": "Oscar ",
        "tenedor_vehiculo": "Hilda Mora",
        "tenedor_trailer": "Rosa Vega",
        "afiliacion_vehiculo": "Propio",
        "tipo_vehiculo": "Planchon",
        "tipo_carroceria": "Furgon",
        "tipo_trailer": "Estacas",
        "generador_carga": "Carga Uno",
        "cliente_paga": "Paga ",
        "peso_vacio": "2.5 Ton",
        "standby": 2,
        "flete": 5_000_000,
        "valor_pago": Decimal("1234567.89"),
        "flete_empresa": Decimal("200000.75"),
        "otro_recibe": True,
        "manifiesto": 10001,
        "remesa": 20001,
        "origen": "Bogota",
        "destino": "Medellin",
        "productos": "COD-001",
        "novedad": "Creado -> Fin de Cargue -> En transito",
        "fecha_fin_cargue": ago(hours=20),
        "cumplidos_total": 2,
        "cumplidos_ok": 2,
        "cumplidos_anulados": 0,
        "viaje_cumplido": True,
        "liquidacion_consecutivo": 555,
        "liquidacion_anulada": False,
    },
    2002: {
        "reserva_booking": None,
        "placa_vehiculo": None,
        "documento_conductor": None,
        "planta_origen": None,
        "cliente": None,
        "afiliacion_vehiculo": "Tercero",
        "reporto_fin_cargue": False,
        "cumplidos_total": None,
        "liquidacion_anulada": None,
    },
    2003: {
        "planta_origen": "Planta Facatativa, Planta Girardot",
        "planta_destino": "Bodega Unica",
    },
    2004: {
        "manifiesto": 30001,
        "remesa": 40001,
        "estado_solicitud": "En transito",
        "ultimo_estado_novedad": "Creado",
    },
}


@pytest.fixture(scope="module")
def scenario(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("scenario"), **build_four_request_scenario()
    )


@pytest.fixture(scope="module")
def wide_rows(spark, scenario):
    return collect_rows_by_key(request_snapshot(spark, scenario), KEY)


def build_expected_snapshot(source_dir):
    """Build the expected snapshot rows for the window by merging the per-topic SQL results."""
    rows_by_key = {
        row[KEY]: row
        for row in run_duckdb_query(
            source_dir, load_job_statement(topics.request_own_fields)
        )
    }
    for name, topic in vars(topics).items():
        if name.startswith("request_"):
            for row in run_duckdb_query(source_dir, load_job_statement(topic)):
                rows_by_key.get(row[KEY], {}).update(row)
    return [
        {name: row[name] for name in SNAPSHOT.names} for row in rows_by_key.values()
    ]


def test_snapshot_has_one_row_per_request_and_matches_schema(
    spark, scenario, wide_rows
):
    assert wide_rows.keys() == EXAMPLES.keys()
    assert len(SNAPSHOT) == 119
    assert (
        request_snapshot(spark, scenario).schema.simpleString()
        == SNAPSHOT.simpleString()
    )


@pytest.mark.parametrize("request_id", EXAMPLES)
def test_snapshot_row_matches_expected_values(wide_rows, request_id):
    expected = EXAMPLES[request_id]
    assert {name: wide_rows[request_id][name] for name in expected} == expected


def test_first_history_event_has_explicit_null_previous_status(wide_rows):
    first_event, *later_events = json.loads(wide_rows[2001]["eventos_detalle"])
    assert first_event == {
        "evento_id": 1,
        "fecha_hora": "2026-01-14T12:00:00.000000",
        "estado_anterior": None,
        "estado_actual": "Creado",
        "comentario": None,
    }
    assert [event["estado_actual"] for event in later_events] == [
        "Fin de Cargue",
        "En transito",
    ]


def test_snapshot_is_empty_for_future_window(spark, scenario):
    assert request_snapshot(
        spark, scenario, TimeWindow(ago(days=-10), ago(days=-11))
    ).isEmpty()


def test_snapshot_matches_reference_sql(spark, folder):
    assert_same_rows(
        collect_rows(request_snapshot(spark, folder)), build_expected_snapshot(folder)
    )


def test_snapshot_matches_reference_sql_without_auto_broadcast(spark, awkward_folder):
    with settings(spark, NO_AUTO_BROADCAST):
        rows = collect_rows(request_snapshot(spark, awkward_folder))
    assert_same_rows(rows, build_expected_snapshot(awkward_folder))


def test_segmented_history_matches_reference_sql(spark, tmp_path):
    """The request's last segments contain only unknown statuses, and many timestamps are tied."""
    tables = build_four_request_scenario()
    tables["status_events"] += [
        {
            "id": 100 + n,
            "request_id": 2001,
            "requeststatus_id": 99 if n % 50 < 10 else (1, 7, 10, None)[n % 4],
            "created_at": ago(minutes=n % 50),
            "comment": f"[{n}] 🚚",
        }
        for n in range(3000)
    ]
    source_dir = write_source_tables(tmp_path, **tables)
    assert_same_rows(
        collect_rows(request_snapshot(spark, source_dir)),
        build_expected_snapshot(source_dir),
    )


def test_oversized_history_raises_with_request_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "MAX_HISTORY_BYTES", 10_000)
    tables = build_four_request_scenario()
    tables["status_events"] += [
        {"id": n, "request_id": 2003, "created_at": ago()} for n in range(100, 400)
    ]
    with pytest.raises(Exception, match="history of request 2003 does not fit"):
        topics.request_event_history(
            spark, write_source_tables(tmp_path, **tables)
        ).collect()


def test_missing_source_column_raises(spark, tmp_path):
    path = f"{write_source_tables(tmp_path, **build_four_request_scenario())}/requests.parquet"
    pq.write_table(pq.read_table(path).drop_columns("freight"), path)
    with pytest.raises(AnalysisException, match="freight"):
        topics.request_own_fields(spark, tmp_path)


def test_report_files_have_all_columns_and_are_sorted_by_rank(
    spark, given_folder, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = analyst_report(spark, given_folder, tmp_path / "report").orderBy(
            "report_rank"
        )
    parts = [
        pq.read_table(path) for path in sorted((tmp_path / "report").glob("*.parquet"))
    ]
    assert len(parts) > 1
    assert all(part.column_names == SNAPSHOT.names for part in parts)
    written_keys = [key for part in parts for key in part[KEY].to_pylist()]
    assert written_keys == [row[KEY] for row in index_df.collect()]


def test_json_comments_are_grouped_by_value(spark, folder):
    event_ids_by_json = defaultdict(list)
    for event in run_duckdb_query(
        folder, "SELECT id, comment FROM status_events WHERE comment IS NOT NULL"
    ):
        try:
            value = json.loads(event["comment"], parse_int=float)
        except ValueError:
            continue
        if isinstance(value, dict):
            event_ids_by_json[json.dumps(value, sort_keys=True)].append(event["id"])

    result = normalize_json_comments(spark, folder).collect()
    assert len(result) == sum(map(len, event_ids_by_json.values()))
    results_by_id = {row.id: row[1:] for row in result}
    for canonical_json, event_ids in event_ids_by_json.items():
        (group_result,) = {results_by_id[event_id] for event_id in event_ids}
        normalized, first_id, group_size = group_result
        assert json.loads(normalized) == json.loads(canonical_json)
        assert (first_id, group_size) == (min(event_ids), len(event_ids))
