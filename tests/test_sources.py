"""Test dataset folders, the file source and the session's shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.session import (
    materialize,
    new_work_folder,
    get_shared_folder,
    get_shuffle_partitions,
)
from skyledger.sources.catalog import list_user_objects
from skyledger.sources.folder import (
    READ_ERRORS,
    MissingDatasetError,
    IncompleteDatasetError,
)
from skyledger.sources.source import FileSource
from tests.comparison import collect_row_counts, collect_rows, collect_values


def test_write_lowercases_names_and_overwrites_datasets(folder, table):
    store = folder("not/yet/there")
    assert store.is_empty() and store.names() == []
    store.write_all(
        {"GATES": table("n int", 1, 2), "Lounges": table("name string, opened date")}
    )
    store.write("gates", table("n int", 3))
    assert store.names() == ["gates", "lounges"]
    assert collect_rows(store.read("gates")) == [(3,)]
    assert store.read("lounges").dtypes == [("name", "string"), ("opened", "date")]
    with pytest.raises(ValueError, match="only in case"):
        store.write_all({"A": table("n int"), "a": table("n int")})


def test_only_committed_datasets_have_a_commit_timestamp(folder, table):
    store = folder("raw")
    store.write("gates", table("n int", 1))
    store.write("lounges", table("n int", 1))
    Path(store.path("begun")).mkdir()
    Path(store.path("single")).touch()
    assert (
        store.committed_at("gates")
        < store.committed_at("lounges")
        <= store.committed_at("single")
    )
    assert store.committed_at("begun") is None and store.committed_at("absent") is None


def test_partially_written_dataset_is_rejected(folder, table):
    store = folder("raw")
    writer = table("n int", 1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(store.path("gates"))
    Path(store.path("gates"), "_temporary").mkdir()
    with pytest.raises(IncompleteDatasetError):
        store.read("gates")
    with pytest.raises(MissingDatasetError, match="gates, lounges"):
        store.require(["gates", "lounges"])


def test_unreadable_datasets_are_skipped_only_on_request(folder, table):
    store = folder("raw")
    store.write("gates", table("n int", 1))
    # Simulate a corrupt Parquet file.
    Path(store.path("broken")).write_bytes(b"PAR1 and no footer")
    result = store.load(["gates", "broken", "absent"], skip_unreadable=True)
    assert [*result.done] == ["gates"]
    assert sorted(result.skipped) == ["absent", "broken"]
    assert "not a Parquet file" in result.skipped["broken"]
    with pytest.raises(READ_ERRORS):
        store.load(["gates", "broken"])


@pytest.mark.parametrize(("rows", "files"), [(5, 1), (25, 4), (500, 10)])
def test_preview_limits_files_scanned(spark, folder, rows, files):
    store = folder("raw")
    store.write("gates", spark.range(100, numPartitions=10))
    preview = store.preview("gates", rows)
    assert len(set(collect_values(preview, "id"))) == min(rows, 100)
    assert len(preview.inputFiles()) == files


@pytest.fixture
def source(spark, folder, table):
    store = folder("source")
    ticket_rows = [
        ("it's", datetime(2024, 3, 31, 2, 30)),
        ("economy", datetime(2024, 3, 31, 3, 30)),
    ]
    store.write("TICKETS", table("CLASS string, DEPARTURE timestamp_ntz", *ticket_rows))
    store.write(
        "catalog_objects",
        table(
            "tabschema string, tabname string, tabtype string", ("SYSCAT  ", "X", "T")
        ),
    )
    return FileSource(spark, store.root)


def test_table_names_are_case_insensitive(source):
    assert source.tables(["Tickets"])["tickets"].columns == ["class", "departure"]
    assert source.count_rows("tickets") == 2
    assert source.preview("tickets", 1).count() == 1


@pytest.mark.parametrize(
    ("cabin", "rows"), [("it's", 1), ("' OR 1 = 1 --", 0), ("{table_0}", 0)]
)
def test_query_parameters_prevent_sql_injection(source, cabin, rows):
    sql = "SELECT count(*) AS ` N `, '{x}' AS Braces FROM Tickets WHERE class = :cabin;"
    assert source.query(sql, {"cabin": cabin}).first().asDict() == {
        "n": rows,
        "braces": "{x}",
    }


def test_query_preserves_naive_timestamps_and_existing_temp_views(spark, source):
    spark.range(1).createOrReplaceTempView("tickets")
    sql = "WITH early AS (SELECT * FROM tickets WHERE departure = :at) SELECT class FROM early -- one row"
    assert collect_row_counts(
        source.query(sql, {"at": datetime(2024, 3, 31, 2, 30)})
    ) == {("it's",): 1}
    assert spark.table("tickets").columns == ["id"]
    spark.catalog.dropTempView("tickets")


def test_source_without_user_tables_is_rejected(source):
    with pytest.raises(LookupError, match="No user table"):
        list_user_objects(source)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_work_folder(spark, "test").startswith(checkpoint_dir)


def test_initial_partition_count_overrides_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "5000"
    )
    assert (get_shuffle_partitions(spark), get_shuffle_partitions(session)) == (8, 5000)


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
