"""Tests for corrupt or incomplete datasets that appear valid. All corruption is simulated."""

import shutil
from pathlib import Path

import pytest

from skyledger.jobs.audit import verify_extract
from skyledger.jobs.extract import extract
from skyledger.jobs.inspection import check_raw_files, load_previews
from skyledger.jobs.outputs import check_outputs
from skyledger.jobs.serve import PreparedData
from skyledger.plans.quality import table_preview
from skyledger.sources.folder import (
    READ_ERRORS,
    Folder,
    MissingDatasetError,
    IncompleteDatasetError,
)
from skyledger.sources.source import FileSource
from tests.comparison import collect_rows, collect_values


@pytest.fixture
def source(spark, folder):
    folder("source").write(
        "tickets",
        spark.range(4000, numPartitions=2).selectExpr("id", "md5(string(id)) AS seat"),
    )
    return FileSource(spark, folder("source").root)


def copy_parts_without_checksums(raw, source_path):
    """Copy a dataset without its .crc files, as a transfer between systems would, and return the part file paths."""
    shutil.copytree(
        source_path, raw.path("tickets"), ignore=shutil.ignore_patterns("*.crc")
    )
    return sorted(Path(raw.path("tickets")).glob("part-*"))


def test_corrupt_pages_with_valid_footer_are_detected_and_reextracted(source, folder):
    raw = folder("raw")
    _, part_file = copy_parts_without_checksums(raw, source.folder.path("tickets"))
    content = bytearray(part_file.read_bytes())
    content[len(content) // 2 : len(content) // 2 + 64] = bytes(64)
    part_file.write_bytes(content)

    assert raw.read("tickets").count() == 4000
    assert collect_values(check_raw_files(raw, ["tickets"]), "status") == [
        "needs_repull"
    ]
    assert [*extract(source, raw, ["tickets"]).copied] == ["tickets"]
    assert collect_rows(check_raw_files(raw, ["tickets"]), "status", "rows") == [
        ("ok", 4000)
    ]


def test_table_with_truncated_last_part_is_skipped_and_reported_or_raises(
    spark, source, folder, awkward_dir
):
    raw = folder("raw")
    shutil.copytree(awkward_dir, raw.root, ignore=shutil.ignore_patterns("tickets.*"))
    _, last_part = copy_parts_without_checksums(raw, source.folder.path("tickets"))
    last_part.write_bytes(last_part.read_bytes()[:300])

    previews = load_previews(raw, ["airports", "tickets"], rows=5, skip_unreadable=True)
    assert previews.done["airports"].rows.count() == 5 and [*previews.skipped] == [
        "tickets"
    ]
    report = table_preview(spark, raw.root, rows=5, skip_unreadable=True)
    assert collect_rows(report.where("issue IS NOT NULL"), "table", "total_rows") == [
        ("tickets", None)
    ]
    assert report.count() == 6
    with pytest.raises(READ_ERRORS):
        load_previews(raw, ["tickets"], rows=5)
    assert collect_rows(verify_extract(source, raw, ["tickets"])) == [
        ("tickets", "unreadable", 4000, None, None, None)
    ]


@pytest.mark.parametrize("committer", [1, 2])
def test_aborted_write_is_detected_as_incomplete(spark, tmp_path, committer):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.algorithm.version", committer)
    raw = Folder(session, tmp_path)
    fail_on_last_row = "id < 1199 OR assert_true(reflect('java.lang.Thread', 'sleep', 1000L) IS NULL) IS NULL"
    with pytest.raises(READ_ERRORS):
        raw.write(
            "tickets", session.range(1200, numPartitions=4).where(fail_on_last_row)
        )

    assert bool([*Path(raw.path("tickets")).glob("part-*")]) == (committer == 2)
    assert collect_values(check_raw_files(raw, ["tickets"]), "status") == [
        "needs_repull"
    ]
    with pytest.raises(IncompleteDatasetError):
        raw.read("tickets")


def test_write_parts_commits_only_after_last_part(spark, folder):
    raw = folder("raw")
    with pytest.raises(READ_ERRORS):
        raw.write_parts(
            "tickets",
            [spark.range(5), spark.range(5).where("assert_true(id < 0) IS NULL")],
        )
    assert raw.missing(["tickets"]) == ["tickets"]
    assert (
        raw.write_parts("tickets", [spark.range(5), spark.range(3)]).count()
        == raw.read("tickets").count()
        == 8
    )


def test_empty_output_directory_is_reported_as_missing(folder):
    output = folder("output")
    Path(output.path("revenue_by_route")).mkdir(parents=True)
    assert set(collect_rows(check_outputs(output), "status", "rows")) == {
        ("missing", None)
    }
    with pytest.raises(MissingDatasetError, match="revenue_by_route"):
        PreparedData.open(folder("processed"), output)
