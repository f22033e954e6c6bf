import errno
from types import SimpleNamespace

import pytest

from loadbay import session, storage
from loadbay.session import materialize, get_shared_folder, temporary_folder
from loadbay.sinks import replacing
from loadbay.sinks.commits import write_commit, read_last_commit
from loadbay.sources import listing
from loadbay.sources.listing import list_files, list_matching_files
from tests.support import (
    assert_rows,
    make_hadoop_only_uri,
    unset_checkpoint_folder,
    read_files,
    disable_hard_links,
    patch_shared_folders,
    write_files,
)


@pytest.fixture(params=["file", "mock"])
def folder(request, tmp_path):
    """Create a folder on the local filesystem or on PyArrow's in-memory filesystem, which simulates remote storage."""
    uri = f"{request.param}://{tmp_path}/a b%20"
    storage.make_folder(uri)
    return uri


def test_failed_write_preserves_existing_file_and_cleans_up_staging(folder):
    def generate_failing_chunks():
        yield b"half"
        raise ConnectionError

    with pytest.raises(ConnectionError), storage.fresh_folder(
        folder, ".incoming-", keep=True
    ) as staging_dir:
        storage.write_file(f"{folder}/x.gz", [b"first ", b"version"], staging_dir)
        storage.write_file(f"{folder}/x.gz", generate_failing_chunks(), staging_dir)
    assert b"".join(storage.read_chunks(f"{folder}/x.gz")) == b"first version"
    assert [entry.base_name for entry in storage.list_folder(folder)] == ["x.gz"]


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "settings", [{}, {"spark.checkpoint.dir": "/scratch/of/one/machine"}]
)
def test_cluster_never_falls_back_to_local_folder(settings, monkeypatch):
    monkeypatch.setattr(session, "qualify", lambda spark, path: f"file://{path}")
    mock_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf=settings)
    if settings:
        assert (
            get_shared_folder(mock_spark)
            == f"file://{settings['spark.checkpoint.dir']}/loadbay-app-1"
        )
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(mock_spark)


def test_cluster_without_checkpoint_folder_falls_back_to_warehouse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    unset_checkpoint_folder(spark, monkeypatch, f"file:{tmp_path}")
    assert_rows(materialize(spark.range(3)), [(0,), (1,), (2,)])
    assert [path.name for path in tmp_path.iterdir()] == [
        f"loadbay-{spark.sparkContext.applicationId}"
    ]


def test_warehouse_inaccessible_to_executors_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    # /proc/self/cwd resolves to each process's own working directory, simulating a node-local path on a cluster.
    unset_checkpoint_folder(spark, monkeypatch, "file:/proc/self/cwd/warehouse")
    monkeypatch.chdir(tmp_path)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    assert list((tmp_path / "warehouse").iterdir()) == []


def test_writes_reads_and_lists_files_on_hadoop_only_filesystem(spark, tmp_path):
    folder = f"{make_hadoop_only_uri(spark, tmp_path)}/a b%20"
    assert (
        storage.list_folder(folder) == []
        and not storage.get_file_info(f"{folder}/x.gz").is_file
    )
    with storage.fresh_folder(folder, ".incoming-") as staging_dir:
        storage.write_file(f"{folder}/x.gz", [b"first"], staging_dir)
        storage.write_file(
            f"{folder}/x.gz", [b"second ", b"\xff\0version"], staging_dir
        )
    assert (tmp_path / "a b%20" / "x.gz").read_bytes() == b"second \xff\0version"
    assert b"".join(storage.read_chunks(f"{folder}/x.gz", 7, 10)) == b"\xff\0v"
    assert list(storage.scan_folder(folder)) == [("x.gz", 16)]
    with pytest.raises(FileNotFoundError):
        storage.open_file(f"{folder}/missing")
    with pytest.raises(FileNotFoundError):
        storage.move(f"{folder}/missing", f"{folder}/x.gz")
    assert storage.get_file_info(f"{folder}/x.gz").size == 16


def test_conflicting_commit_fails_on_hadoop_only_filesystem(spark, tmp_path):
    folder = make_hadoop_only_uri(spark, tmp_path)
    write_commit(folder, read_last_commit(folder), writer="first")
    with pytest.raises(FileExistsError):
        write_commit(folder, {}, writer="second")
    assert read_last_commit(folder) == {"writer": "first", "number": 1}


def test_temporary_folder_is_created_and_removed_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    hadoop_uri = make_hadoop_only_uri(spark, tmp_path)
    patch_shared_folders(spark, monkeypatch, hadoop_uri, hadoop_uri)
    with temporary_folder(spark) as temp_dir:
        assert temp_dir.startswith(hadoop_uri)
        assert_rows(materialize(spark.range(2), temp_dir), [(0,), (1,)])
    assert [path.name for path in tmp_path.rglob("*")] == [
        f"loadbay-{spark.sparkContext.applicationId}"
    ]


def test_lists_and_moves_all_file_batches_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FEW_FILES", 2)
    monkeypatch.setattr(replacing, "NAMES_PER_PORTION", 2)
    files = {
        "data_x": b"1",
        "data/_a": b"22",
        "data/.b": b"",
        "data/c d%20": b"333",
        "data/e/f/g/h": b"4444",
    }
    write_files(tmp_path / "in", {**files, "other/x": b"stays"})
    hadoop_uri = make_hadoop_only_uri(spark, tmp_path)
    assert_rows(list_files(spark, f"{hadoop_uri}/missing", missing_ok=True), [])
    assert_rows(
        list_files(spark, f"{hadoop_uri}/in", recursive=False),
        [("data_x", 1, f"{hadoop_uri}/in/data_x")],
    )
    listing_df = list_files(spark, f"{hadoop_uri}/in", "data")
    replacing.move_files(listing_df, f"{hadoop_uri}/in", f"{hadoop_uri}/out")
    assert read_files(tmp_path / "out") == files and read_files(tmp_path / "in") == {
        "other/x": b"stays"
    }
    assert_rows(
        listing_df,
        [
            (name, len(content), f"{hadoop_uri}/in/{name}")
            for name, content in files.items()
        ],
    )


def test_viewfs_listing_returns_paths_readable_by_executors(spark, tmp_path):
    write_files(tmp_path, {"a b%20/names-1.csv": "one", "a b%20/other.csv": "two"})
    (matched_file,) = list_matching_files(
        spark, f"{make_hadoop_only_uri(spark, tmp_path, 'viewfs')}/a b%20/names-*.csv"
    ).collect()
    assert spark.sparkContext.parallelize([matched_file.path], 1).flatMap(
        storage.read_chunks
    ).collect() == [b"one"]


def test_falls_back_to_warehouse_when_executors_cannot_open_checkpoint_folder(
    spark, tmp_path, monkeypatch
):
    patch_shared_folders(
        spark,
        monkeypatch,
        make_hadoop_only_uri(spark, tmp_path),
        f"file:{tmp_path}/warehouse",
    )
    assert (
        get_shared_folder(spark)
        == f"file:{tmp_path}/warehouse/loadbay-{spark.sparkContext.applicationId}"
    )


def test_never_falls_back_to_warehouse_inaccessible_to_executors(
    spark, tmp_path, monkeypatch
):
    hadoop_uri = make_hadoop_only_uri(spark, tmp_path)
    patch_shared_folders(
        spark, monkeypatch, hadoop_uri, "file:/proc/self/cwd/own-warehouse"
    )
    monkeypatch.chdir(tmp_path)
    assert (
        get_shared_folder(spark)
        == f"{hadoop_uri}/loadbay-{spark.sparkContext.applicationId}"
    )


@pytest.mark.parametrize("code", [errno.EPERM, errno.ENOTSUP, errno.ENOSYS])
def test_conflicting_commit_fails_on_mount_without_hard_links(
    tmp_path, monkeypatch, code
):
    disable_hard_links(monkeypatch, code)
    folder = f"file://{tmp_path}"
    write_commit(folder, {}, writer="first")
    with pytest.raises(FileExistsError):
        write_commit(folder, {}, writer="second")
    assert read_last_commit(folder) == {"writer": "first", "number": 1}
    assert [path.name for path in (tmp_path / "_commits").iterdir()] == [
        "0000000001.json"
    ]


def test_commit_fails_on_io_error(tmp_path, monkeypatch):
    disable_hard_links(monkeypatch, errno.EIO)
    with pytest.raises(OSError) as exc_info:
        write_commit(f"file://{tmp_path}", {}, writer="first")
    assert (
        exc_info.value.errno == errno.EIO
        and read_last_commit(f"file://{tmp_path}") == {}
    )
