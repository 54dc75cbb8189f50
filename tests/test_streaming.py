"""Test that each streaming job matches its batch equivalent across micro-batches, restarts and failures."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.operators import copies
from skyledger.plans.airline import AirlineDataset
from skyledger.plans.registry import get_report_sql, add_cleaned_table_ctes
from skyledger.streaming import jobs, sinks
from skyledger.streaming.feed import STATE_STORE_SETTINGS, Feed
from tests.comparison import assert_matches_sql, collect_row_counts

ROUTE_DAILY_REVENUE_SQL = """
    SELECT route_code, origin, destination, departure::DATE AS departure_date, count(*) AS n_tickets,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue, avg(price) AS avg_ticket_price
    FROM sold LEFT JOIN clean_routes USING (route_code) GROUP BY ALL
"""

# Maps each job to its streaming source table, its static tables and the SQL for its expected final output.
JOBS = {
    jobs.clean_tickets: ("tickets", [], get_report_sql("tickets_clean")),
    jobs.monthly_revenue: ("tickets", [], get_report_sql("revenue_by_month")),
    jobs.route_daily_revenue: (
        "tickets",
        ["routes"],
        add_cleaned_table_ctes(ROUTE_DAILY_REVENUE_SQL),
    ),
    jobs.extend_flight_master: (
        "flights",
        ["routes", "airplanes", "airports"],
        get_report_sql("flight_master_build"),
    ),
}


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Feed(
        str(tmp_path / "arrivals"),
        str(tmp_path / "progress"),
        files_per_batch=1,
        state_partitions=2,
    )


@pytest.fixture
def run(spark, awkward_dir, feed, folder):
    def run_to_completion(job):
        static_dfs = AirlineDataset(spark, awkward_dir).tables(*JOBS[job][1])
        return job(feed, folder("live"), *static_dfs).read_when_done()

    return run_to_completion


def shuffle_and_split_table(awkward_dir, table_name, num_parts):
    arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(6).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [
        arrow_table.take(shuffled_indices[offset::num_parts])
        for offset in range(num_parts)
    ]


def write_parts_atomically(feed, *parts):
    """Write each file under a hidden name and then rename it, so a running job never reads a partial file."""
    input_dir = Path(feed.arrivals)
    for part in parts:
        pq.write_table(part, input_dir / "_unfinished")
        (input_dir / "_unfinished").rename(
            input_dir / f"{len([*input_dir.iterdir()])}.parquet"
        )


@pytest.mark.parametrize("job", JOBS)
def test_batches_and_restarts_do_not_change_the_result(awkward_dir, feed, run, job):
    table_name, _, expected_sql = JOBS[job]
    first, *remaining = shuffle_and_split_table(awkward_dir, table_name, 3)
    write_parts_atomically(feed, first)
    run(job)
    write_parts_atomically(feed, *remaining)
    assert_matches_sql(run(job), awkward_dir, expected_sql)


@pytest.mark.parametrize("job", JOBS)
def test_output_is_empty_without_input_rows(awkward_dir, empty_dir, feed, run, job):
    table_name, _, expected_sql = JOBS[job]
    assert_matches_sql(run(job), empty_dir, expected_sql)
    write_parts_atomically(feed, pq.read_table(f"{empty_dir}/{table_name}.parquet"))
    assert_matches_sql(run(job), empty_dir, expected_sql)


@pytest.mark.parametrize("job", [jobs.monthly_revenue, jobs.route_daily_revenue])
def test_batch_is_replayed_after_partition_overwrite_failure(
    awkward_dir, feed, run, monkeypatch, job
):
    first, second, third = shuffle_and_split_table(awkward_dir, "tickets", 3)
    write_parts_atomically(feed, first)
    run(job)
    original_replace_partitions = sinks.replace_partitions

    def write_partially_and_fail(df, *args):
        original_replace_partitions(df.where("n_tickets % 2 = 0"), *args)
        raise OSError("stopped")

    write_parts_atomically(feed, second)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        for module in (sinks, jobs):
            patched.setattr(module, "replace_partitions", write_partially_and_fail)
        run(job)
    write_parts_atomically(feed, third)
    assert_matches_sql(run(job), awkward_dir, JOBS[job][2])


def test_job_with_trigger_interval_stays_active(awkward_dir, feed, folder):
    stream = jobs.monthly_revenue(
        replace(feed, interval="100 milliseconds"), folder("live")
    )
    try:
        for part in shuffle_and_split_table(awkward_dir, "tickets", 2):
            write_parts_atomically(feed, part)
            stream.query.processAllAvailable()
        assert stream.query.isActive
    finally:
        stream.query.stop()
    result_df = jobs.monthly_revenue(feed, folder("live")).read_when_done()
    assert sum(progress.numInputRows for progress in stream.query.recentProgress) > 0
    assert_matches_sql(result_df, awkward_dir, JOBS[jobs.monthly_revenue][2])


def test_late_ticket_rewrites_only_its_month_partition(awkward_dir, feed, run):
    tickets = pq.read_table(f"{awkward_dir}/tickets.parquet")
    write_parts_atomically(feed, tickets)
    files_before = set(run(jobs.monthly_revenue).inputFiles())
    write_parts_atomically(
        feed, tickets.filter(pc.field("departure") < datetime(1971, 1, 1))
    )
    (rewritten_file,) = set(run(jobs.monthly_revenue).inputFiles()) - files_before
    assert "year=1970/month=1/" in rewritten_file


@pytest.mark.parametrize("job", [jobs.clean_tickets, jobs.extend_flight_master])
def test_batch_is_replayed_after_append_failure(
    awkward_dir, feed, run, monkeypatch, job
):
    first, second, third = shuffle_and_split_table(awkward_dir, JOBS[job][0], 3)
    write_parts_atomically(feed, first)
    run(job)
    original_replace_partitions = sinks.replace_partitions

    def write_partially_and_fail(df, *args):
        original_replace_partitions(df.where("hash(*) % 2 = 0"), *args)
        raise OSError("stopped")

    write_parts_atomically(feed, second)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(sinks, "replace_partitions", write_partially_and_fail)
        run(job)
    write_parts_atomically(feed, third, first)
    assert_matches_sql(run(job), awkward_dir, JOBS[job][2])
    assert not Path(feed.checkpoint, "state").exists()


def test_sink_prunes_key_range_partitions_and_drops_late_duplicates(
    spark, table, tmp_path
):
    sink = sinks.DeduplicatingAppendSink(str(tmp_path / "live"), F.expr("id DIV 100"))
    for batch_id in range(3):
        sink(
            spark.range(300 * batch_id, 300 * batch_id + 300).selectExpr(
                "id", "string(NULL) AS note"
            ),
            batch_id,
        )
    late_df = table(
        "id long, note string",
        (7, None),
        (7, "other"),
        (7, "other"),
        (899, None),
        (None, None),
    )
    assert {
        Path(file).parts[-3] for file in sink.stored_near(late_df, 3).inputFiles()
    } == {"key_range=0", "key_range=8"}
    assert collect_row_counts(sink.stored_near(late_df, 3)) == {
        (7, None): 1,
        (899, None): 1,
    }
    sink(late_df, 3)
    appended_df = spark.read.parquet(sink.path).where("batch = 3")
    assert collect_row_counts(appended_df, "id", "note") == {
        (7, "other"): 1,
        (None, None): 1,
    }


def test_batch_is_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    sink = sinks.DeduplicatingAppendSink(str(tmp_path / "live"), F.expr("id DIV 100"))
    sink(spark.range(300), 0)
    monkeypatch.setattr(sinks, "replace_partitions", lambda df, *_args: df.explain())
    sink(spark.range(200, 500), 1)
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_large_batch_is_deduplicated_with_bounded_file_count_and_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_ROWS", 500)
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 500)
    sink = sinks.DeduplicatingAppendSink(str(tmp_path / "live"), F.expr("id DIV 1500"))
    df = spark.range(6000).selectExpr(
        "nullif(id, 0) AS id", "if(id % 3 = 0, NULL, 'note') AS note"
    )
    sink(df.where("id IS NULL OR id % 2 = 0"), 0)
    sink(df.union(df.where("id < 1000")), 1)
    assert collect_row_counts(
        spark.read.parquet(sink.path), "id", "note"
    ) == collect_row_counts(df)
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(sink.path).glob("*/batch=1/*.parquet")
    ]
    num_tasks, num_key_ranges = 20, 4
    assert len(file_row_counts) < num_tasks + num_key_ranges
    assert max(file_row_counts) <= 500


def test_large_batch_is_scanned_only_for_planning_and_shuffle(
    feed, folder, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_ROWS", 2000)
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 2000)
    batches = [[None, *range(5000)], [], [None, None, *range(4000, 9000), 8000]]
    write_parts_atomically(
        feed, *(pa.table({"ticket_id": pa.array(ids, pa.int64())}) for ids in batches)
    )
    stream = jobs.clean_tickets(feed, folder("live"), ids_per_range=3000)
    assert collect_row_counts(stream.read_when_done(), "ticket_id") == {
        (ticket_id,): 1 for ticket_id in [None, *range(9000)]
    }
    assert sum(
        progress.numInputRows for progress in stream.query.recentProgress
    ) == 2 * sum(map(len, batches))


@pytest.mark.parametrize("key", ["7", "NULL"])
def test_skewed_key_is_split_across_files_without_data_loss(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_ROWS", 2000)
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 2000)
    sink = sinks.DeduplicatingAppendSink(str(tmp_path / "live"), F.expr("id DIV 4000"))
    df = spark.range(12_000).selectExpr(
        f"if(id % 3 = 0, id, {key}) AS id", "if(id % 3 = 1, NULL, id) AS note"
    )
    sink(df.where("note IS NULL OR note < 3000"), 0)
    sink(df, 1)
    assert collect_row_counts(
        spark.read.parquet(sink.path), "id", "note"
    ) == collect_row_counts(df.distinct())
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(sink.path).glob("*/*/*.parquet")
        )
        <= 2000
    )


@pytest.mark.parametrize("writer", ["batch", "stream"])
def test_output_dataset_owned_by_another_job_is_rejected(
    spark, awkward_dir, feed, folder, tmp_path, writer
):
    write_parts_atomically(
        feed, pq.read_table(f"{awkward_dir}/tickets.parquet").slice(0, 3)
    )
    if writer == "batch":
        folder("live").write("revenue_by_month", spark.range(1))
    else:
        jobs.monthly_revenue(
            Feed(feed.arrivals, str(tmp_path / "other")), folder("live")
        ).read_when_done()
    with pytest.raises(FileExistsError, match="another job"):
        jobs.monthly_revenue(feed, folder("live"))


def test_starting_a_job_leaves_session_config_unchanged(spark, run):
    conf_keys = ["spark.sql.shuffle.partitions", *STATE_STORE_SETTINGS]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    run(jobs.monthly_revenue)
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
