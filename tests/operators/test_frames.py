"""Tests for materializing intermediate results in the shared checkpoint directory and for repeating rows."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hoodscope.operators.frames import materialize, repeat_rows
from hoodscope.session import get_shared_folder
from tests.comparison import assert_same_rows
from tests.rows import make_df


def get_materialized_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert get_materialized_folder(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_repeat_rows_numbers_copies_across_chunks(spark):
    repeated_df = repeat_rows(
        make_df(spark, "key string, copies bigint", [("many", 140_000), ("one", 1)]),
        "copies",
        "no",
    )
    assert_same_rows(
        repeated_df.drop("copies"),
        [("one", 1), *[("many", i) for i in range(1, 140_001)]],
    )
