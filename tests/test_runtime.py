"""Tests for resolving checkpoint and output directories."""

from unittest.mock import Mock

import pytest

from factorloom.runtime import checkpoint, output_folder, shared_folder


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_outputs_default_to_unique_subdirectories_of_checkpoint_dir(caplog):
    spark = session("yarn", "hdfs:///shared/")
    output_dirs = {output_folder(spark, None) for _ in range(2)}
    assert len(output_dirs) == 2
    assert all(
        path.startswith("hdfs:///shared/factorloom-") and path in caplog.text
        for path in output_dirs
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_local_session_falls_back_to_temp_dir():
    spark = session("local[2]", None)
    checkpoint_dir = shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_checkpoints_are_reliable(spark):
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()
