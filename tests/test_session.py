"""Where jobs write: the shared folder named by the session."""

from __future__ import annotations

import pytest

from fareway.session import checkpoint_root, run_folder


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in exposing only the settings the folder logic reads."""

    def __init__(self, **conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context()


def test_uses_the_configured_shared_folder():
    s = _Session(**{"spark.checkpoint.dir": "hdfs://nn/shared/ck/", "spark.master": "yarn"})
    assert checkpoint_root(s) == "hdfs://nn/shared/ck"
    a, b = run_folder(s, "ingest"), run_folder(s, "ingest")
    assert a.startswith("hdfs://nn/shared/ck/fareway/ingest/") and a != b


def test_local_session_gets_a_private_folder():
    s = _Session(**{"spark.master": "local[2]"})
    root = checkpoint_root(s)
    assert root and s.conf.get("spark.checkpoint.dir") == root and s.sparkContext.dir == root


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(**{"spark.master": "yarn"}))
