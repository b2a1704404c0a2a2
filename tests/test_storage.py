from unittest import mock

import pytest

from farelens.storage import materialize, get_shared_dir


def make_session(master, checkpoint_dir=None):
    session = mock.Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///checkpoints")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn"))


def test_materialize_truncates_lineage(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(5).write.parquet(path)
    materialized_df = materialize(spark.read.parquet(path))
    spark.range(1).write.mode("overwrite").parquet(path)
    assert materialized_df.count() == 5
