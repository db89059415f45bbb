"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_finding",
    "_findings",
    "_placement",
    "_ids",
    "document",
    "row",
    "s",
    "count",
    "node",
    "Score",
    "n_words",
    "items",
    "shard",
    "n_tokens",
    "a.b",
    "back`tick",
)

VOCABULARY = [
    a + b + c for a in "bdgklmnñprstV" for b in "aeiouü" for c in ("", "n", "s.", "r,")
]


def random_text(seed: int, n_words: int) -> str:
    """Generate random text. Texts from different seeds share at most a few consecutive words."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, very long texts, and duplicate rows and IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\v\f\r"),
        (904, "one"),
        (905, "\0 nul\0 \x1c no\xa0break 🚚 İ ÀB <|endoftext|> it's\r\n\r\n  42"),
        (906, random_text(906, 300_000)),
        (907, "x" * 200_001),
        (908, random_text(908, 60)),
        (908, random_text(908, 60)),
        (909, random_text(909, 60)),
        (909, random_text(910, 60)),
        (None, random_text(911, 60)),
        (None, None),
    ]


def build_document_table(rows: Iterable[Document]) -> pa.Table:
    """Build a table of ``doc_id, text`` and the conflicting columns, each filled with its name."""
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def write_corpus_table(
    spark: SparkSession, folder: Path, table: pa.Table, name="documents"
) -> DataFrame:
    """Write the table as three Parquet files to get multiple partitions, then read it back."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True)
    for part in range(3):
        row_indices = pa.array(range(part, len(table), 3), pa.int64())
        pq.write_table(table.take(row_indices), path / f"{part}.parquet")
    return spark.read.parquet(str(path))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_other_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert conflicting columns not in ``overwritten`` are unchanged and all names are unique."""
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert all(row[name] == name for row in rows for name in preserved)
    assert all(len({name.lower() for name in row.asDict()}) == len(row) for row in rows)
