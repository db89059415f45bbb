"""Tests for slot table balance and stability, and for assigning documents to shards."""

import re
from collections import Counter

import pytest

from haulview.llm import sharding
from haulview.llm.queries import SHARDS, shard_placements
from haulview.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)
from tests.llm.corpora import (
    assert_other_columns_preserved,
    sorted_tuples,
    edge_case_documents,
)
from tests.support import get_final_adaptive_plan


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    # Worked example from the Maglev paper, which introduced this lookup table.
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, size: iter(preferences[shard])
    )
    assert build_slot_table("cab", 7) == list("babacca")
    assert build_slot_table("ac", 7) == list("aaaaccc")


def test_slot_table_is_balanced_and_shard_removal_reassigns_few_other_slots():
    names = shard_names(100)
    before = build_slot_table(names)
    after = build_slot_table(names[1:])
    assert set(Counter(before).values()) == {TABLE_SIZE // 100, TABLE_SIZE // 100 + 1}
    reassigned_count = sum(
        old not in (new, names[0]) for old, new in zip(before, after, strict=True)
    )
    assert reassigned_count < 0.01 * TABLE_SIZE


@pytest.mark.parametrize(
    ("shards", "size"),
    [("ab", 9), ("ab", 1), ("ab", 2**31 - 1), ("", 7), ("aa", 7), ("abc", 2)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(list(shards), size)


def test_rows_are_sharded_by_slot_without_skew_from_duplicate_text(documents, tmp_path):
    rows = [
        *edge_case_documents(),
        *((n, "one of many copies") for n in range(1000, 5000)),
    ]
    names = shard_names(4)
    actual = write_shards(
        documents(rows), str(tmp_path / "shards"), names, 401
    ).collect()
    slot_table = build_slot_table(names, 401)
    assert sorted_tuples((row.doc_id, row.text) for row in actual) == sorted_tuples(
        rows
    )
    assert all(row.shard == slot_table[row.slot] for row in actual)
    assert len({row.slot for row in actual if row.doc_id == 908}) == 1
    assert max(Counter(row.shard for row in actual).values()) < 1100
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert_other_columns_preserved(actual, "shard")
    assert assign_shards(documents([]), names).count() == 0


def test_shard_assignment_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, given_folder
):
    assigned_df = shard_placements(spark, given_folder)
    plan = get_final_adaptive_plan(assigned_df)
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Pandas|Arrow|RDD|ShuffleQueryStage", plan)
    assert {row.shard for row in assigned_df.collect()} <= set(shard_names(SHARDS))
