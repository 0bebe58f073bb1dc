"""Streaming job definitions for a lake: each job's source, output path and checkpoint location."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarnhouse.operators.relational import union_batches
from tarnhouse.plans.lake import WORKS_TABLE, Lake
from tarnhouse.runtime import filesystem
from tarnhouse.schemas import CLEANED_WORK_SCHEMA, WORK_SCHEMA
from tarnhouse.sources.json_lines import stream_json_tree
from tarnhouse.sources.raw_tables import stream_raw_table
from tarnhouse.streaming import buffering, crossings, landing, pages, works


@dataclass(frozen=True)
class StreamingJob:
    """A job that streams from ``source`` into the directory ``name`` in a ``zone`` of the lake."""

    source: Callable[[Lake], DataFrame]
    run: Callable[[DataFrame, str, str, str | None], StreamingQuery]
    zone: str
    name: str

    def target(self, lake: Lake) -> str:
        return lake.path(self.zone, self.name)

    def start(self, lake: Lake, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Keep running if ``every`` sets a trigger interval, e.g. ``"5 minutes"``."""
        return self.run(
            self.source(lake), self.target(lake), lake.path("streams", self.name), every
        )

    def catch_up(self, lake: Lake) -> str:
        """Process all available input and return the output path."""
        self.start(lake).awaitTermination()
        return self.target(lake)


class LandingJob(StreamingJob):
    """A job that lands the feed. A lake cannot switch landing jobs, since a second one would duplicate the data."""

    def target(self, lake: Lake) -> str:
        return lake.landed_feed

    def start(self, lake: Lake, every: str | None = None) -> StreamingQuery:
        is_first_run = not filesystem.exists(
            lake.spark, lake.path("streams", self.name)
        )
        if is_first_run and filesystem.has_data_files(lake.spark, lake.landed_feed):
            raise FileExistsError(f"Another job lands the feed in {lake.landed_feed}.")
        return super().start(lake, every)


def _raw_table_source(name: str) -> Callable[[Lake], DataFrame]:
    return lambda lake: stream_raw_table(lake.spark, lake.raw_tables, name)


def _stream_landed_files(lake: Lake) -> DataFrame:
    landing_dirs = (lake.landed_works, lake.landed_feed)
    for path in landing_dirs:
        filesystem.make_folder(lake.spark, path)
    return union_batches(
        *(stream_json_tree(lake.spark, path, WORK_SCHEMA) for path in landing_dirs)
    )


_WORKS_SOURCE = _raw_table_source("works_raw")
_CROSSINGS_SOURCE = _raw_table_source("crossings_raw")

LAND_WORKS = LandingJob(_WORKS_SOURCE, landing.land_works, "raw", "streamed_works")
BUFFER_WORKS = LandingJob(
    _WORKS_SOURCE, buffering.land_works_buffered, "raw", "buffered_works"
)
CLEAN_WORKS = StreamingJob(
    _stream_landed_files, works.clean_works, "cleaned", "appended_works"
)
DEDUPE_WORKS = StreamingJob(
    _WORKS_SOURCE, works.dedupe_works, "cleaned", "distinct_works"
)
LATEST_WORKS = StreamingJob(
    _WORKS_SOURCE, works.track_latest_works, "cleaned", "live_works"
)
TOP_CITED = StreamingJob(_WORKS_SOURCE, works.track_top_cited, "cleaned", "top_cited")
ARRIVALS = StreamingJob(
    _WORKS_SOURCE, works.monitor_arrivals, "processed", "arrival_windows"
)
PAGING = StreamingJob(
    _raw_table_source("api_pages"), pages.track_paging, "processed", "paging"
)
CLEAN_CROSSINGS = StreamingJob(
    _CROSSINGS_SOURCE, crossings.append_cleaned, "cleaned", "appended_crossings"
)
SUMMARY = StreamingJob(
    _CROSSINGS_SOURCE, crossings.track_summary, "cleaned", "live_summary"
)

_WORKS_FEED_JOBS = (
    LAND_WORKS,
    BUFFER_WORKS,
    DEDUPE_WORKS,
    LATEST_WORKS,
    TOP_CITED,
    ARRIVALS,
)
JOBS_BY_NAME = {
    job.name: job
    for job in (*_WORKS_FEED_JOBS, CLEAN_WORKS, PAGING, CLEAN_CROSSINGS, SUMMARY)
}


def feed_to_warehouse(
    lake: Lake, every: str | None = None, land: LandingJob = LAND_WORKS
) -> list[StreamingQuery]:
    """Land and clean the feed, then register the result as the warehouse's ``works`` table.

    Without ``every``, the stages process their backlogs sequentially. With it, both queries keep running.
    """
    queries = []
    for job in (land, CLEAN_WORKS):
        queries.append(job.start(lake, every))
        if not every:
            queries[-1].awaitTermination()
    lake.warehouse().crawl(
        WORKS_TABLE, CLEAN_WORKS.target(lake), StructType.fromDDL(CLEANED_WORK_SCHEMA)
    )
    return queries
