"""Tests for scalar functions, aggregates, row hashing and JSON canonicalization."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulview.functions import aggregates, times
from haulview.functions.columns import classify, compose_name
from haulview.functions.fingerprint import row_hash
from haulview.functions.json_text import canonical_json
from haulview.functions.times import TimeWindow, timestamp_ntz_literal
from haulview.plans.event_log import normalize_json_comments
from haulview.plans.schema import SNAPSHOT
from haulview.sources.schemas import DATE, FLAG, INT, LONG, MONEY, TEXT, TIME
from tests import support
from tests.support import ago, frame, collect_values

SAMPLE_VALUES = {
    LONG: (0, 2**62),
    INT: (0, -1),
    TEXT: ("", " "),
    FLAG: (False, True),
    DATE: (date(2026, 1, 1), date(2026, 1, 2)),
    TIME: (datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 2, 30, 0, 1)),
    MONEY: (Decimal(0), Decimal("0.000001")),
}

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=10,
)


def hashes(df):
    return collect_values(df.select(row_hash(df.schema)))


def test_compose_name_requires_first_part_and_keeps_separator(spark):
    names_df = spark.createDataFrame(
        [("Ana", "Luz"), ("Ana", None), (None, "Luz")], "a string, b string"
    )
    assert collect_values(names_df.select(compose_name("a", "b"))) == [
        "Ana Luz",
        "Ana ",
        None,
    ]


def test_classify_returns_first_matching_label(spark):
    flags_df = spark.createDataFrame(
        [(True, True), (None, True), (None, None)], "a boolean, b boolean"
    )
    labels_df = flags_df.select(
        classify({"first": F.col("a"), "second": F.col("b")}, "neither")
    )
    assert collect_values(labels_df) == ["first", "second", "neither"]


def test_time_window_includes_start_and_excludes_end(spark):
    timestamps = [
        ago(days=7, microseconds=1),
        ago(days=7),
        ago(microseconds=1),
        ago(),
        None,
    ]
    df = spark.createDataFrame(list(enumerate(timestamps)), "id int, at timestamp_ntz")
    assert [
        row.id for row in TimeWindow.trailing(ago(), 7).filter(df, "at").collect()
    ] == [1, 2]
    open_ended = TimeWindow.trailing(ago(), 7, bounded=False)
    assert [row.id for row in open_ended.filter(df, "at").collect()] == [1, 2, 3]


def test_time_window_slices_are_contiguous_with_partial_last_slice():
    assert TimeWindow(ago(days=5), ago()).slices(timedelta(days=2)) == [
        TimeWindow(ago(days=5), ago(days=3)),
        TimeWindow(ago(days=3), ago(days=1)),
        TimeWindow(ago(days=1), ago()),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: TimeWindow(ago(), ago(days=1)),
        lambda: TimeWindow.trailing(ago(), 0),
        lambda: TimeWindow(ago()).slices(timedelta(days=1)),
        lambda: timestamp_ntz_literal(datetime(2026, 1, 1, tzinfo=UTC)),
    ],
)
def test_invalid_time_arguments_raise_value_error(mistake):
    with pytest.raises(ValueError):
        mistake()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    new_york_dst_gap_ts = timestamp_ntz_literal(datetime(2026, 3, 8, 2, 40, 0, 500))
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            times.elapsed(
                timestamp_ntz_literal(datetime(2026, 3, 8, 1)), new_york_dst_gap_ts
            ),
            times.period_start(new_york_dst_gap_ts, timedelta(minutes=15)),
            times.week_of(new_york_dst_gap_ts),
        )
        assert result_df.first() == (
            6000.0005,
            datetime(2026, 3, 8, 2, 30),
            date(2026, 3, 2),
        )


def test_ordered_aggregates_handle_sort_order_and_nulls(spark):
    df = spark.createDataFrame(
        [(4, None), (2, "Z"), (0, "b"), (3, "b"), (1, ""), (-1, "Á")],
        "n int, text string",
    ).repartition(3)
    result_df = df.agg(
        aggregates.concat_ordered("text", ["n"], "|"),
        aggregates.concat_distinct("text", "|"),
        aggregates.concat_distinct("text", "|", F.col("n") > 3),
        aggregates.latest_value("text", ["n"]),
        aggregates.latest_value("text", ["n"], F.col("n") < 3),
    )
    assert result_df.first() == ("Á|b||Z|b", "|Z|b|Á", None, None, "Z")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(True, False), (None, False), (False, None), (False, True)], True),
        ([(True, False), (False, False)], False),
        ([(True, True)], None),
    ],
)
def test_all_complete_ignores_excluded_rows_and_null_flags(spark, rows, expected):
    flags_df = spark.createDataFrame(rows, "done boolean, annulled boolean")
    assert (
        flags_df.agg(aggregates.all_complete("done", "annulled")).first()[0] is expected
    )


def test_row_hash_detects_changes_in_every_snapshot_column(spark):
    base_row = {field.name: SAMPLE_VALUES[field.dataType][0] for field in SNAPSHOT}
    variants = [
        base_row | {field.name: value}
        for field in SNAPSHOT
        for value in (None, SAMPLE_VALUES[field.dataType][1])
    ]
    digests = hashes(frame(spark, SNAPSHOT, [base_row, base_row, *variants]))
    assert len(set(digests)) == 1 + 2 * 119
    assert {len(digest) for digest in digests} == {32}


def test_row_hash_avoids_concatenation_collisions(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    assert len(set(hashes(spark.createDataFrame(pairs, "a string, b string")))) == len(
        pairs
    )


def test_row_hash_distinguishes_long_text_from_padded_copy_and_digest(spark):
    long_text = "x" * 100_000
    texts = [long_text, long_text + " ", hashlib.sha256(long_text.encode()).hexdigest()]
    assert len(set(hashes(spark.createDataFrame(zip(texts), "text string")))) == 3


def test_row_hash_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30),)], "at timestamp_ntz")
    with support.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        tokyo_hashes = hashes(df)
    assert hashes(df) == tokyo_hashes


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            ' {"b" : [1, {"y":2,"x":1}], "a":"\\u00f1"}\n',
            '{"a":"ñ","b":[1,{"x":1,"y":2}]}',
        ),
        ('{"a":1,"a":null}', '{"a":null}'),
        ("[1, 1.0, 10e-1, 1E2, -0.0, 0.50]", "[1,1,1,100,0,0.5]"),
        (
            "[12345678901234567890123456789012345, 10e999]",
            "[12345678901234567890123456789012345,1e+1000]",
        ),
        ('"\\ud83d\\ude9a \\ud83d"', '"🚚 \\ud83d"'),
        ('{"a":1} and more', None),
        ('{"a":', None),
        ("{'a':1}", None),
        ('{"a":NaN}', None),
        ('{"a":NaN,"a":1}', None),
        ('{"a":01}', None),
        ('{"a":"raw\nbreak"}', None),
    ],
)
def test_canonical_json(text, expected):
    assert canonical_json(text) == expected


def test_canonical_json_handles_deep_nesting():
    assert (
        canonical_json('{"a": [' * 1500 + "]}" * 1500) == '{"a":[' * 1500 + "]}" * 1500
    )


@settings(database=None, deadline=None)
@given(JSON_VALUES)
def test_canonical_json_preserves_value_and_normalizes_formatting(value):
    canonical = canonical_json(json.dumps(value, ensure_ascii=False))
    assert json.loads(canonical) == value
    assert canonical_json(json.dumps(value, indent=2, sort_keys=True)) == canonical


@settings(database=None, deadline=None, max_examples=2000)
@given(
    st.lists(st.sampled_from([*'[]{}:, -.e01\\"', '"a"', '"a":', "null"]), max_size=9)
)
def test_canonical_json_accepts_valid_and_rejects_invalid_json(tokens):
    text = "".join(tokens)
    try:
        value = json.loads(text, parse_float=Decimal)
    except json.JSONDecodeError:
        assert canonical_json(text) is None
    else:
        assert json.loads(canonical_json(text), parse_float=Decimal) == value


def test_normalize_json_comments_handles_deep_nesting_large_exponents_and_nul_bytes(
    spark, tmp_path
):
    nested_json = '{"a":' * 30_000 + "1" + "}" * 30_000
    large_exponent = "9" * 5000
    comments = [
        nested_json,
        '{"b":1e9999999999999999999}',
        '{"b":10.0E+9999999999999999998}',
        f'{{"b":-0.50e-{large_exponent}}}',
        '{"a":1}\0x',
        '{"a":1}',
        '{"a":2}',
        '{"a":2}\0x',
    ]
    events = [{"id": n, "comment": comment} for n, comment in enumerate(comments)]
    normalized_df = normalize_json_comments(
        spark, support.write_source_tables(tmp_path, status_events=events)
    )
    assert sorted(normalized_df.collect()) == [
        (0, nested_json, 0, 1),
        (1, '{"b":1e+9999999999999999999}', 1, 2),
        (2, '{"b":1e+9999999999999999999}', 1, 2),
        (3, f'{{"b":-5e-1{"0" * 5000}}}', 3, 1),
        (5, '{"a":1}', 5, 1),
        (6, '{"a":2}', 6, 1),
    ]
