from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bidledger.concurrency import run_concurrently
from bidledger.storage import folders
from bidledger.storage.editions import VersionStore
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
    shared_folder,
)


def create_stub_session(master, conf):
    """Create a minimal SparkSession stub for testing ``shared_folder``."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_stub_session(master, {}))


def test_local_mode_reuses_default_shared_folder():
    session = create_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)


def test_intermediate_tables_are_cleaned_up_on_context_exit(spark, shared_dir):
    with intermediates(spark) as retain_outer:
        with intermediates(spark) as retain_inner:
            df, metrics = materialize_measuring(spark.range(5), total=F.sum("id"))
            run_concurrently(spark, lambda _: materialize(df), "ab")
            df = retain_inner(df)
            assert len(list(shared_dir.glob("scratch-*/table-*"))) == 4
        result = retain_outer(df)

    assert (result.count(), metrics) == (5, {"total": 10})
    assert len(list(shared_dir.iterdir())) == 1


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.ManagedFolder(spark, str(tmp_path))


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    first_writer = VersionStore(spark, str(tmp_path))
    second_writer = VersionStore(spark, str(tmp_path))
    for writer in (first_writer, second_writer, second_writer):
        with writer.new():
            pass
    second_writer.expire_own(keep=[3])
    assert [version.number for version in second_writer.newest_first()] == [3, 1]


def test_only_committed_versions_are_visible_and_numbers_are_not_reused(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    with store.new(month="June"):
        pass
    with pytest.raises(KeyboardInterrupt), store.new(month="July") as folder:
        folders.make_folder(spark, folder)
        raise KeyboardInterrupt
    assert store.latest().note == {"month": "June"}

    with store.new(month="July"):
        pass
    assert [version.number for version in store.newest_first()] == [3, 1]
