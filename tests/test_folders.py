"""Test checkpoint directory selection, working directory cleanup and output publishing."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from planremit import folders
from planremit.config import MissingSettingError
from planremit.folders import WorkingDirectories, published, get_shared_dir
from planremit.operators.lineage import materialize


def session_without_shared_folder(master: str):
    """Return a stub session, since the real session's master and shared directory are fixed."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "master",
    ["yarn", "k8s://cluster", "spark://cluster:7077", "local-cluster[2,1,1024]"],
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder(master))


def test_local_mode_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[8]")
    assert Path(get_shared_dir(session)).parent == tmp_path
    assert get_shared_dir(session) == get_shared_dir(session)


def test_cleanup_preserves_and_lists_working_dirs_of_other_runs(spark, output_dir):
    this_run = WorkingDirectories(spark, output_dir)
    other_run = WorkingDirectories(spark, output_dir)
    paths = [
        Path(this_run.folder("old")),
        Path(this_run.folder("new")),
        Path(other_run.folder("old")),
    ]
    for path in paths:
        path.mkdir(parents=True)
    assert this_run.remove_others(keep="new") == [str(paths[2])]
    assert [path.exists() for path in paths] == [False, True, True]


def test_publish_archives_previous_output_and_rolls_back_on_failure(
    spark, tmp_path, monkeypatch
):
    def publish(text):
        with published(spark, str(tmp_path / "out")) as staging_dir:
            folders.write_text(spark, f"{staging_dir}/part-0", text)

    publish("first")
    publish("second")
    original_move = folders._move

    def fail_on_staged_move(spark, source, target):
        if "/_new-" in source:
            raise OSError("disk full")
        original_move(spark, source, target)

    monkeypatch.setattr(folders, "_move", fail_on_staged_move)
    with pytest.raises(OSError, match="disk full"):
        publish("third")
    files = tmp_path.rglob("part-0")
    content_by_dir = {
        path.relative_to(tmp_path).parts[0]: path.read_text() for path in files
    }
    assert content_by_dir == {"out": "second", "_superseded": "first"}
