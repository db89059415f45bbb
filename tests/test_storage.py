"""Parquet target storage tests: overwrite behavior, crash recovery and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from haulview.defaults import CLOCK
from haulview.sources.day_table import DayPartitionedTable
from haulview.sources.scratch import scratch_root, write_table
from tests.support import frame


class SimulatedCrash(BaseException):
    """Simulates a killed process, which ``except Exception`` handlers cannot catch."""


def simulate_crash(*args):
    raise SimulatedCrash


def crash_during_partition_overwrite(
    table, df, overwrite=DayPartitionedTable.overwrite_days
):
    overwrite(table, df.where("id = 1"))
    raise SimulatedCrash


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").exists()


def test_scratch_root_requires_shared_storage_on_cluster():
    def get_scratch_root(master, warehouse_dir):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return scratch_root(SimpleNamespace(conf=conf, sparkContext=spark_context))

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root("yarn", "file:/home/warehouse")
    assert get_scratch_root("yarn", "hdfs:///warehouse").startswith(
        "hdfs:///warehouse/"
    )
    assert get_scratch_root("local[2]", "file:/home/warehouse").startswith(
        "file:/home/warehouse/"
    )
