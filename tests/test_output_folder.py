"""Where jobs write when the session names no folder for their tables."""

import os
from types import SimpleNamespace

import pytest

from trialkit.sources.tables import output_root


def session(master, warehouse):
    """What ``output_root`` asks of a session; checkpoints go to a folder that Spark made for this session."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "hdfs://store/checkpoints/5f0c")
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=warehouse: default), sparkContext=context)


DEFAULT = f"file:{os.getcwd()}/spark-warehouse"


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[3,2,1024]"])
def test_a_cluster_does_not_write_to_the_drivers_disk(master):
    assert output_root(session(master, DEFAULT)) == "hdfs://store/checkpoints/trialkit"


@pytest.mark.parametrize("master, warehouse", [("local", DEFAULT), ("local[4]", DEFAULT), ("yarn", "hdfs://store/tables/")])
def test_a_warehouse_that_all_tasks_reach_is_used(master, warehouse):
    assert output_root(session(master, warehouse)) == f"{warehouse.rstrip('/')}/trialkit"
