"""Test streaming jobs with out-of-order input, a restart after each batch, and a batch replay that simulates a crash."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from galeframe.queries import streams_sql
from galeframe.queries.inputs_sql import FEED
from galeframe.sources.tables import stream_table, table_path
from galeframe.streaming.coverage import SensorCoverage
from galeframe.streaming.ingest import FeedIngest, WorkbookArrivals, watch_workbooks
from galeframe.streaming.means import HourlyMeans, LiveClimatology
from galeframe.streaming.pairs import LabelledPairs, union_streams
from galeframe.streaming.turbines import TurbineState
from tests.support.documents import build_vendor_sheet, build_workbook
from tests.support.frames import assert_same_rows, at, run_sql, collect_sorted_rows

NUM_BATCHES = 3


class IncrementalSource:
    """A streaming input directory populated from the source tables one batch at a time."""

    def __init__(self, spark, source: str, folder: Path):
        self.spark = spark
        self.source = source
        self.folder = str(folder / "arrivals")
        self.job_folder = str(folder / "job")

    def stream(self, table_name: str):
        Path(table_path(self.folder, table_name)).mkdir(parents=True, exist_ok=True)
        return stream_table(self.spark, self.folder, table_name)

    def deliver(self, table_name: str, batch_index: int) -> None:
        table = pq.read_table(table_path(self.source, table_name))
        row_indices = np.array_split(
            np.random.default_rng(0).permutation(len(table)), NUM_BATCHES
        )[batch_index]
        pq.write_table(
            table.take(row_indices),
            f"{table_path(self.folder, table_name)}/{batch_index}.parquet",
        )

    def run(self, job_factory, stream_df, batches):
        """Start a new job after writing each batch. Delete the second batch's commit so that Spark replays it."""
        for batch_id, batch in enumerate(batches):
            self.deliver(*batch)
            job = job_factory(self.spark, self.job_folder).catch_up(stream_df)
            if batch_id == 1:
                for commit_file in Path(self.job_folder, "checkpoint", "commits").glob(
                    "*1*"
                ):
                    commit_file.unlink()
        return job


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path) -> IncrementalSource:
    return IncrementalSource(spark, awkward_dir, tmp_path)


def list_table_batches(table_name: str) -> list[tuple[str, int]]:
    return [(table_name, batch_index) for batch_index in range(NUM_BATCHES)]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            HourlyMeans,
            "turbine_readings",
            streams_sql.STREAM_HOURLY_MEANS,
            id="hourly means",
        ),
        pytest.param(
            TurbineState,
            "turbine_readings",
            streams_sql.STREAM_ROLLING_FEATURES,
            id="turbine state",
        ),
        pytest.param(
            SensorCoverage,
            "turbine_readings",
            streams_sql.STREAM_SENSOR_COVERAGE,
            id="coverage",
        ),
        pytest.param(
            LiveClimatology,
            "sensor_feed",
            streams_sql.STREAM_CLIMATOLOGY,
            id="climatology",
        ),
    ],
)
def test_processing_is_exactly_once_across_restarts(arrivals, job, table, sql):
    completed_job = arrivals.run(job, arrivals.stream(table), list_table_batches(table))
    assert completed_job.table.log().version == NUM_BATCHES
    assert_same_rows(completed_job.read(), run_sql(arrivals.source, sql))


def test_each_message_is_accepted_or_quarantined_once(arrivals):
    job = arrivals.run(
        FeedIngest, arrivals.stream("sensor_feed"), list_table_batches("sensor_feed")
    )
    assert_same_rows(
        job.read(), run_sql(arrivals.source, streams_sql.STREAM_FEED_INGEST)
    )
    rejected_sql = f"""
    select distinct message_id, dt_text, if(plant_name is null, 'no_plant', 'bad_time') as reason
    from ({FEED}) where plant_name is null or dt is null
    """
    assert_same_rows(
        job.quarantined().select("message_id", "dt_text", "reason"),
        run_sql(arrivals.source, rejected_sql),
    )


def test_asof_join_updates_matches_regardless_of_stream_arrival_order(arrivals):
    meter_batches = list_table_batches("meter_readings")
    reading_batches = list_table_batches("turbine_readings")
    union_df = union_streams(
        arrivals.stream("meter_readings"), arrivals.stream("turbine_readings")
    )
    job = arrivals.run(
        LabelledPairs,
        union_df,
        [
            meter_batches[0],
            *reading_batches[:2],
            *meter_batches[1:],
            reading_batches[2],
        ],
    )
    assert_same_rows(
        job.read(), run_sql(arrivals.source, streams_sql.STREAM_METER_ASOF_JOIN)
    )


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_watched_directory_loads_each_workbook_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    content = build_workbook({"WTG01": build_vendor_sheet([[44927.0, 2, 350]])})
    (input_dir / "2023 추가+1.xlsx").write_bytes(content)
    WorkbookArrivals(spark, job_dir).catch_up(watch_workbooks(spark, str(input_dir)))
    (input_dir / "2024.XLSX").write_bytes(content)
    # Simulate a truncated file.
    (input_dir / "cut.xlsx").write_bytes(content[:100])

    job = WorkbookArrivals(spark, job_dir)
    query = job.start(watch_workbooks(spark, str(input_dir)), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    load_log = collect_sorted_rows(job.read().select("file_name", "status"))
    assert load_log == [
        ("2023 추가+1.xlsx", "loaded"),
        ("2024.XLSX", "loaded"),
        ("cut.xlsx", "unreadable"),
    ]
    assert job.readings.read().count() == 2
