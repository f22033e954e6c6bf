import hashlib
import random

import pytest

from loadbay import storage
from loadbay.plans.delivery import (
    audit_destination,
    deliver_csv_files,
    plan_delivery,
    resume_delivery,
)
from loadbay.sinks import connectors, copying, replacing
from loadbay.sinks.csv import export_csv_file
from loadbay.sinks.delivery import deliver_files, fingerprint_file, stage_file
from loadbay.sources import listing
from loadbay.sources.listing import list_files
from tests.odd_rows import BUCKET_OBJECTS, REMOTE_FILES
from tests.support import assert_rows, read_files, disable_random_writes, write_files

SELECTED_OBJECTS = {
    "a.csv": "data2/a.csv",
    "_empty.csv": "data/_empty.csv",
    "año 1%20.csv.bak": "data/año 1%20.csv.bak",
    "packed.csv.gz": "data/packed.csv.gz",
    "parts.csv": "data/parts.csv/chunk-1",
    "same.csv": "data/same.csv",
}
DELIVERED_FILES = {
    file_name: BUCKET_OBJECTS[object_name]
    for file_name, object_name in SELECTED_OBJECTS.items()
}


def measures(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "bucket", BUCKET_OBJECTS)


@pytest.mark.parametrize("prefix", ["", "data", "data/archive/de", "nothing"])
@pytest.mark.parametrize("few_files", [0, listing.FEW_FILES])
def test_lists_all_files_matching_prefix(spark, root, prefix, few_files, monkeypatch):
    monkeypatch.setattr(listing, "FEW_FILES", few_files)
    expected = [
        (name, len(content))
        for name, content in BUCKET_OBJECTS.items()
        if name.startswith(prefix)
    ]
    assert_rows(
        list_files(spark, root, prefix).select("object_name", "n_bytes"), expected
    )


def test_missing_bucket_raises_but_missing_destination_is_treated_as_empty(
    spark, root, tmp_path
):
    with pytest.raises(FileNotFoundError):
        deliver_csv_files(spark, tmp_path / "mistyped", "data", tmp_path / "out")
    assert_rows(
        audit_destination(spark, root, "data2", tmp_path / "out").select("status"),
        [("missing",)],
    )


def test_delivery_plan_reports_outcome_per_object(spark, root):
    skipped = {
        "data/a.csv": "overwritten",
        "data/parts.csv/chunk-0": "overwritten",
        "data/UPPER.CSV": "not_csv",
        "data/archive/deep/deeper/b.csv": "not_csv",
        "data_c.csv": "no_file_name",
    }
    expected = skipped | dict.fromkeys(SELECTED_OBJECTS.values(), "deliver")
    assert_rows(
        plan_delivery(spark, root, "data").select("object_name", "outcome"),
        expected.items(),
    )


def test_delivery_copies_exact_bytes_and_leaves_no_temp_files(spark, root, tmp_path):
    receipts_df = deliver_csv_files(spark, root, "data", tmp_path / "out")
    assert_rows(
        receipts_df,
        [
            (name, SELECTED_OBJECTS[name], *measures(content))
            for name, content in DELIVERED_FILES.items()
        ],
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    } == DELIVERED_FILES
    assert read_files(tmp_path / "bucket") == BUCKET_OBJECTS


@pytest.mark.parametrize("scheme", ["file", "local"])
def test_large_file_checksum_is_correct_with_or_without_mount(
    spark, tmp_path, monkeypatch, scheme
):
    """PyArrow's ``local:`` scheme is treated as a remote filesystem, which does not support range writes."""
    monkeypatch.setattr(copying, "RANGE_BYTES", 1000)
    large_content = random.Random(8).randbytes(20_001)
    root = write_files(
        tmp_path / "in", {"data/large.csv": large_content, "data/small.csv": b"x"}
    )
    receipts_df = deliver_csv_files(
        spark, f"{scheme}://{root}", "data", f"{scheme}://{tmp_path}/out"
    )
    assert read_files(tmp_path / "out") == {
        "large.csv": large_content,
        "small.csv": b"x",
    }
    assert_rows(
        receipts_df.select("n_bytes", "sha256"),
        [measures(large_content), measures(b"x")],
    )


@pytest.fixture
def concatenated(spark, monkeypatch):
    """Add concat support to ``local:`` via Hadoop's raw local filesystem. Return the part count of each file."""
    part_counts = []
    path_of = connectors.path_of
    concatenate = connectors.concatenate
    raw_fs = connectors.filesystem_of(spark, "file:///").getRawFileSystem()

    def concatenate_spy(spark, parts, target):
        part_counts.append(len(parts))
        concatenate(spark, parts, target)

    monkeypatch.setattr(copying, "RANGE_BYTES", 1000)
    monkeypatch.setattr(
        connectors,
        "path_of",
        lambda spark, uri: path_of(spark, uri.replace("local:", "file:", 1)),
    )
    monkeypatch.setattr(connectors, "filesystem_of", lambda spark, uri: raw_fs)
    monkeypatch.setattr(connectors, "concatenate", concatenate_spy)
    return part_counts


def test_large_files_are_copied_in_parts_when_concat_is_supported(
    spark, tmp_path, concatenated
):
    rng = random.Random(9)
    files = {
        "12:00 año 1%.csv": rng.randbytes(20_001),
        "_even.csv": rng.randbytes(2_000),
        "small.csv": b"x",
    }
    root = write_files(
        tmp_path / "in", {f"data/{name}": content for name, content in files.items()}
    )
    receipts_df = deliver_csv_files(spark, root, "data", f"local://{tmp_path}/out")
    assert read_files(tmp_path / "out") == files and sorted(concatenated) == [2, 21]
    assert_rows(receipts_df.select("n_bytes", "sha256"), map(measures, files.values()))


def test_export_merges_parts_when_concat_is_supported(spark, tmp_path, concatenated):
    export_csv_file(
        spark.range(1_000, numPartitions=3).selectExpr("id", "-id AS minus"),
        f"local://{tmp_path}/a.csv",
    )
    lines = ["id,minus", *(f"{i},{-i}" for i in range(1_000)), ""]
    assert (
        read_files(tmp_path) == {"a.csv": "\n".join(lines).encode()}
        and concatenated[0] > 4
    )


def test_export_succeeds_on_mount_without_random_writes(spark, tmp_path, monkeypatch):
    disable_random_writes(monkeypatch)
    export_csv_file(
        spark.range(1_000, numPartitions=3).selectExpr("id", "-id AS minus"),
        f"{tmp_path}/a.csv",
    )
    lines = ["id,minus", *(f"{i},{-i}" for i in range(1_000)), ""]
    assert read_files(tmp_path) == {"a.csv": "\n".join(lines).encode()}


def test_large_file_delivery_succeeds_on_mount_without_random_writes(
    spark, tmp_path, monkeypatch
):
    disable_random_writes(monkeypatch)
    monkeypatch.setattr(copying, "RANGE_BYTES", 1000)
    files = {"large.csv": random.Random(10).randbytes(20_001), "small.csv": b"x"}
    root = write_files(
        tmp_path / "in", {f"data/{name}": content for name, content in files.items()}
    )
    receipts_df = deliver_csv_files(spark, root, "data", tmp_path / "out")
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    } == files
    assert_rows(receipts_df.select("n_bytes", "sha256"), map(measures, files.values()))


def test_range_write_probe_succeeds_on_local_mount_and_cleans_up(spark, tmp_path):
    assert copying.supports_range_writes(spark, f"file://{tmp_path}")
    assert list(tmp_path.iterdir()) == []


def test_streaming_copy_reads_source_once(tmp_path, monkeypatch):
    base = "file://" + write_files(tmp_path, {"source": "x"})
    opened_uris = []
    open_file = storage.open_file
    monkeypatch.setattr(
        storage, "open_file", lambda uri: opened_uris.append(uri) or open_file(uri)
    )
    assert stage_file(base, "copy", "source", f"{base}/source") == [
        ("copy", "source", *measures(b"x"))
    ]
    assert opened_uris == [f"{base}/source"]


def test_delivers_file_exceeding_simple_rename_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replacing, "MAX_SIMPLE_RENAME_BYTES", 3)
    monkeypatch.setattr(storage, "renames_by_copy", lambda uri: True)
    root = write_files(
        tmp_path / "in", {"data/huge 1%.csv": "12345", "data/small.csv": "x"}
    )
    deliver_csv_files(
        spark, root, "data", write_files(tmp_path / "out", {"huge 1%.csv": "old"})
    )
    assert read_files(tmp_path / "out") == {"huge 1%.csv": b"12345", "small.csv": b"x"}


def test_failed_copy_leaves_destination_unchanged(spark, tmp_path):
    destination = write_files(tmp_path / "out", {"a.csv": "old"})
    files_df = list_files(
        spark, write_files(tmp_path / "in", {"a.csv": "new", "b.csv": "new"})
    )
    bad_path_df = files_df.selectExpr(
        "* EXCEPT (path)",
        "object_name AS file_name",
        "replace(path, 'b.csv', 'x') AS path",
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        deliver_files(bad_path_df, destination)
    assert read_files(tmp_path / "out") == {"a.csv": b"old"}


def test_stage_and_move_are_idempotent(tmp_path):
    base = "file://" + write_files(
        tmp_path, {"source": "x", "out/staging/attempt-of-a-lost-task": ""}
    )
    receipts = [
        stage_file(f"{base}/out/staging", "a.csv", "source", f"{base}/source")
        for _ in range(2)
    ]
    for _ in range(2):
        replacing.move_file(f"{base}/out/staging", f"{base}/out", "", "a.csv")
    assert (
        receipts[0] == receipts[1] and (tmp_path / "out" / "a.csv").read_text() == "x"
    )
    with pytest.raises(FileNotFoundError):
        replacing.move_file(
            f"{base}/out/staging", f"{base}/out", "", "never staged.csv"
        )


def test_resume_writes_only_missing_or_mismatched_files(spark, root, tmp_path):
    output_dir = tmp_path / "out"
    destination = write_files(output_dir, REMOTE_FILES)
    statuses = {
        "a.csv": "different",
        "packed.csv.gz": "truncated",
        "parts.csv": "truncated",
        "same.csv": "equal",
    }
    statuses = (
        dict.fromkeys(SELECTED_OBJECTS, "missing") | statuses | {"other": "unexpected"}
    )
    assert_rows(
        audit_destination(spark, root, "data", destination).select(
            "file_name", "status"
        ),
        statuses.items(),
    )
    assert read_files(output_dir) == REMOTE_FILES

    def get_file_stats():
        return {
            path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
            for path in output_dir.iterdir()
        }

    stats_before = get_file_stats()
    final_files = REMOTE_FILES | DELIVERED_FILES
    actions = {"missing": "copied", "equal": "kept", "unexpected": "foreign"}
    expected = [
        (name, actions.get(status, "replaced"), *measures(final_files[name]))
        for name, status in statuses.items()
    ]
    assert_rows(resume_delivery(spark, root, "data", destination), expected)
    assert read_files(output_dir) == final_files
    stats_after = get_file_stats()
    assert {
        name for name in stats_before if stats_before[name] == stats_after[name]
    } == {"same.csv", "other"}
    resume_delivery(spark, root, "data", destination)
    assert get_file_stats() == stats_after


@pytest.mark.parametrize("max_bytes", [None, 0, 3, 4, 7, 10])
def test_fingerprints_do_not_depend_on_chunking(tmp_path, monkeypatch, max_bytes):
    monkeypatch.setattr(storage, "CHUNK_BYTES", 4)
    write_files(tmp_path, {"digits": b"0123456789"})
    assert fingerprint_file(f"file://{tmp_path}/digits", max_bytes) == measures(
        b"0123456789"[:max_bytes]
    )
