"""Where stored aggregates go: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from nextword.session import checkpoint_root, work_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, configured=None):
        self.master = master
        self._dir = None
        self._conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path

    def getConf(self):
        return self._conf


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, configured=None):
        self.sparkContext = _Context(master, configured)
        self.conf = _Conf({})


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_configured_folder_is_used():
    session = _Session("yarn", "hdfs:///shared/ckpt")
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert work_path(session, "x").startswith("hdfs:///shared/ckpt/nextword-x-")


def test_local_session_gets_a_private_folder():
    assert checkpoint_root(_Session("local[2]"))
