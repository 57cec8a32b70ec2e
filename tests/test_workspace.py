"""Tests for the location and cleanup of intermediate results."""

from pathlib import Path
from unittest import mock

import pytest

from tickerloom.workspace import (
    SHARED_DIR_CONFIG_KEY,
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
)


def test_scratch_scope_cleans_up_only_its_own_files(spark_session, tmp_path):
    (tmp_path / "someone else's").write_text("keep")
    with mock.patch.object(spark_session.conf, "get", return_value=str(tmp_path)):
        with scratch_scope(spark_session):
            (materialized_df,) = run_concurrently(
                spark_session, lambda: materialize(spark_session.range(3))
            )
            assert materialized_df.count() == 3
            assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert [path.name for path in Path(tmp_path).iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir_config(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(session)
