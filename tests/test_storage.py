"""Tests for intermediate data storage."""

from unittest.mock import Mock

import pytest

from sliceload.storage import materialize, get_shared_root


def create_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(create_session_without_checkpoint_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = create_session_without_checkpoint_dir("local[2]")
    get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_audit_notes_are_write_once_and_run_ids_reject_path_traversal(workspace):
    run = workspace.audit.run("S.T", "T.T")
    run.note("window", cutoff="é")
    with pytest.raises(FileExistsError):
        run.note("window", cutoff=None)
    assert run.recall("window") == {"cutoff": "é"}
    with pytest.raises(ValueError, match="run id"):
        workspace.audit.recall("../other", "window")
