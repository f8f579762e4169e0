import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import greatest, lit

from tests.builders import make_df
from tests.comparison import assert_same_rows, stored_files
from tillhouse.sources import scratch
from tillhouse.sources.tables import Table

COLUMNS = {"year": "int", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "values.parquet"), COLUMNS, ("year",))
    table.overwrite(make_df(spark, [(1, 10), (2, 20), (None, 30)], COLUMNS))
    return table


def test_overwrite_partitions_replaces_or_clears_only_listed_partitions(spark, table):
    files_before = stored_files(f"{table.path}/year=1")
    table.overwrite_partitions(
        make_df(spark, [(2, 21), (4, 40)], COLUMNS), [(2,), (None,), (5,)]
    )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (4, 40)])
    assert_same_rows(table.read([(4,), (None,)]), [(4, 40)])
    assert stored_files(f"{table.path}/year=1") == files_before


def raise_to_twenty(rows):
    return rows.withColumn("value", greatest("value", lit(20)))


@pytest.fixture
def torn_table(table, monkeypatch):
    """Return a table whose update was interrupted between deleting and rewriting its files."""
    original_overwrite = Table.overwrite

    def interrupt_overwrite(self, rows):
        if self == table:
            shutil.rmtree(self.path)
            raise KeyboardInterrupt
        original_overwrite(self, rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "overwrite", interrupt_overwrite)
        table.update(raise_to_twenty)
    return table


def test_retrying_interrupted_update_loses_no_data(torn_table):
    torn_table.update(raise_to_twenty)
    assert_same_rows(torn_table.read(), [(1, 20), (2, 20), (None, 30)])


def test_interrupted_update_is_not_replayed_after_overwrite(spark, torn_table):
    torn_table.overwrite(make_df(spark, [(7, 1)], COLUMNS))
    torn_table.update(raise_to_twenty)
    assert_same_rows(torn_table.read(), [(7, 20)])


def session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_read_from_session_config():
    session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session_stub(master, {}))


def test_local_session_reuses_default_shared_folder():
    session = session_stub("local[4]", {})
    assert scratch.get_shared_folder(session) == scratch.get_shared_folder(session)
