"""End-to-end pipeline tests on a corpus seeded with cases for each stage."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from haulview.llm import queries
from haulview.sources.scratch import materialize
from tests.llm.corpora import (
    assert_other_columns_preserved,
    sorted_tuples,
    edge_case_documents,
    random_text,
    write_corpus_table,
    build_document_table,
)
from tests.support import assert_matches_reference_sql, get_dataset_path


def write_corpus(spark, folder, rows, labels, items):
    def build_table(values, *fields):
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, pair, strict=True)) for pair in values]
        return pa.Table.from_pylist(records, schema)

    write_corpus_table(
        spark,
        folder,
        build_table(labels, ("doc_id", pa.int64()), ("quality", pa.int32())),
        "labels",
    )
    write_corpus_table(
        spark,
        folder,
        build_table(items, ("item_id", pa.int64()), ("text", pa.string())),
        "benchmark",
    )
    table = build_document_table(rows)
    n_chars = pc.utf8_length(table["text"]).cast(pa.int64())
    return write_corpus_table(spark, folder, table.append_column("n_chars", n_chars))


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, ranks):
    passage = random_text(1001, 55)
    benchmark_text = random_text(1002, 20)
    clean = [(n, random_text(n, 120)) for n in range(60)]
    low_quality = [
        (n, random_text(n, 120).replace(" ", " $$$ ")) for n in range(100, 130)
    ]
    duplicates = [(200, random_text(1, 120)), (201, random_text(2, 115))]
    with_passage = [(n, f"{random_text(n, 90)} {n}\n{passage}") for n in (300, 301)]
    contaminated = [(400, f"{random_text(400, 90)} {benchmark_text}")]
    edge_cases = edge_case_documents()
    labels = [(n, 1) for n, _ in clean + edge_cases] + [
        (n, 0) for n, _ in low_quality[:25]
    ]
    rows = (
        clean
        + low_quality
        + duplicates
        + with_passage
        + [(302, passage)]
        + contaminated
        + edge_cases
    )
    docs = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    retained = clean + list(dict.fromkeys(edge_cases))
    without_passage = [(n, text.removesuffix(passage)) for n, text in with_passage]
    expected_by_stage = [
        [row for row in rows if row not in low_quality],
        retained + with_passage + [(302, passage)] + contaminated,
        retained + without_passage + contaminated,
        retained + without_passage,
    ]
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, actual = result, result.collect()
        assert sorted_tuples((row.doc_id, row.text) for row in actual) == sorted_tuples(
            expected
        )
        assert all(
            row.n_chars == len(row.text) for row in actual if row.text is not None
        )
        assert_other_columns_preserved(actual)

    id_to_token = {rank: token for token, rank in ranks.items()}
    actual = encode(spark, docs, str(tmp_path)).collect()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in actual)
    assert sorted_tuples(
        (row.doc_id, b"".join(map(id_to_token.get, row.token_ids)).decode())
        for row in actual
    ) == sorted_tuples((doc_id, text or "") for doc_id, text in expected_by_stage[-1])
    assert_other_columns_preserved(actual, "n_tokens")


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0
    assert {"doc_id", "token_ids", "n_tokens", "round_trip"} <= set(result.columns)


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.repeated_passages,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, job):
    assert_matches_reference_sql(spark, job, get_dataset_path("sf0.01"))
