"""Tests for cluster requirements: jobs need shared scratch space but no farelane install on the executors."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from farelane import runtime
from farelane.learning import kernels


def mock_session(spark, master, conf):
    """Return a mock session that shares the test session's JVM but reports ``master`` and only the given ``conf``."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    cluster_session = mock_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    paths = {runtime.scratch_path(cluster_session, "rows") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(f"file:{tmp_path}/") for path in paths)


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode(spark):
    assert runtime.scratch_path(mock_session(spark, "local[2]", {}), "rows").startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_path(mock_session(spark, "yarn", {}), "rows")


def test_task_functions_unpickle_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['farelane'] = None; pickle.loads(sys.stdin.buffer.read())"
    payload = cloudpickle.dumps(
        [kernels.sum_by_group, kernels.summarize_shard, kernels.merge_shards]
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
