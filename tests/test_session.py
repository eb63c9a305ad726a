"""Where outputs go, by the settings of the session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from coursemill import session as settings
from coursemill.plans import queries
from coursemill.session import output_root, work_root


def _session(master: str, warehouse: str, checkpoints: str | None):
    """A stand-in for a session on a cluster, which a test cannot start."""
    settings = {"spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": checkpoints}
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key) or default),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        _jvm=SimpleNamespace(System=SimpleNamespace(getProperty=lambda name: "/home/job")))


@pytest.mark.parametrize("master", ["spark://main:7077", "yarn", "local-cluster[3,4,10240]"])
def test_a_cluster_without_a_warehouse_publishes_to_the_shared_folder(master):
    session = _session(master, "file:/home/job/spark-warehouse", "hdfs://store/checkpoints/")
    assert output_root(session) == "hdfs://store/checkpoints/coursemill-output"
    assert work_root(session) == "hdfs://store/checkpoints/coursemill"


def test_a_warehouse_that_was_set_is_used():
    assert output_root(_session("yarn", "hdfs://store/warehouse", "hdfs://store/checkpoints")) == "hdfs://store/warehouse/coursemill"
    assert output_root(_session("local[4]", "file:/home/job/spark-warehouse", "/checkpoints")) == "file:/home/job/spark-warehouse/coursemill"


def test_a_cluster_without_any_shared_folder_is_refused():
    with pytest.raises(ValueError, match="all machines share"):
        output_root(_session("yarn", "file:/home/job/spark-warehouse", None))
