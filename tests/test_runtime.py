from threading import Event
from unittest.mock import Mock

import pytest

from gaugeworks.files import Location
from gaugeworks.runtime import (
    alongside,
    materialized,
    get_shared_folder,
    run_concurrently,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_folder(spark).path == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        data_file = Location(spark, df.inputFiles()[0])
        assert df.count() == 3
        assert get_shared_folder(spark).hadoop_path.toUri().getPath() in data_file.path
    assert not data_file.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_alongside_runs_action_in_background_and_propagates_errors(spark):
    block_entered = Event()
    with alongside(spark, lambda: block_entered.wait(timeout=30)) as get_results:
        block_entered.set()
        assert get_results() == [True]
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass
