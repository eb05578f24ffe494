"""Where jobs write: the shared folder comes from the session, and every run gets a new sub-folder."""

import pytest

from quarry.workspace import fresh_dir, shared_root, table_path


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    # A stand-in with only the two settings the workspace reads.
    def __init__(self, conf_value, context_folder):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_shared_root_prefers_the_setting():
    assert shared_root(_Session("hdfs://nn/shared/", "file:/other")) == "hdfs://nn/shared"
    assert shared_root(_Session(None, "file:/ckpt/abc")) == "file:/ckpt/abc"
    with pytest.raises(RuntimeError):
        shared_root(_Session(None, None))


def test_fresh_dirs_are_unique_and_under_the_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and "/quarry/job-" in a
    assert table_path("/data/tables/", "orders") == "/data/tables/orders.parquet"
