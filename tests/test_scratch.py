"""Tests for scratch directories and caching of intermediate results."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger.scratch import cached, new_scratch_path, shared_folder


def session(master, folder=None):
    spark = Mock()
    spark.conf.get.return_value = folder
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_directory_without_changing_config():
    spark = session("yarn", "hdfs://cluster/shared/")
    assert new_scratch_path(spark, "model").startswith("hdfs://cluster/shared/model-")
    spark.conf.set.assert_not_called()


def test_cluster_session_requires_checkpoint_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn"))


UNCONFIGURED_SESSION_SCRIPT = """
from skyledger.scratch import materialize, shared_folder
from skyledger.session import build_session

spark = build_session(settings={"spark.master": "local[1]", "spark.ui.enabled": "false"})
print(materialize(spark.range(3)).count(), shared_folder(spark))
"""


def test_unconfigured_local_session_falls_back_to_temp_directory(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    stdout = subprocess.check_output(
        [sys.executable, "-c", UNCONFIGURED_SESSION_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=env,
        text=True,
        timeout=300,
    )
    assert stdout.startswith(f"3 file:{tmp_path}/skyledger-")


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached
