"""Jobs that ingest works from stored API pages into the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, zeroifnull

from tarnhouse.operators import paging
from tarnhouse.operators.paging import PAGE_KEY, DEFAULT_INGEST_RULES, IngestRules
from tarnhouse.operators.skew import join_skewed
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics, release
from tarnhouse.schemas import BACKFILLED_WORK_SCHEMA
from tarnhouse.sources.ingested import IngestedWorks
from tarnhouse.sources.json_lines import append_json_lines


def ingest_works(
    runs: DataFrame,
    pages: DataFrame,
    landing_path: str,
    rules: IngestRules = DEFAULT_INGEST_RULES,
) -> int:
    """Incrementally ingest the works selected by each run and return the number newly written.

    Splitting pages across calls gives the same effective result as a single call with all pages, and no
    work is written twice. Only runs with new pages are re-evaluated, using the ledger for known pages.
    """
    sink = IngestedWorks(runs.sparkSession, landing_path)
    if sink.exist():
        page_metadata = _changed_run_metadata(runs, pages, sink.ledger(), rules)
    else:
        page_metadata = paging.extract_page_metadata(runs, pages, rules).withColumn(
            "landed", lit(0)
        )
    if page_metadata is None:
        return 0

    page_metadata = materialize(page_metadata, "page-facts")
    pending_count = col("takes") - col("landed")
    allocations, metrics = materialize_with_metrics(
        paging.with_page_allocations(page_metadata, rules),
        "shares",
        pages=count_if(pending_count > 0),
        works=zeroifnull(F.sum(greatest(pending_count, lit(0)))),
        withdrawing=count_if(pending_count < 0),
    )
    works = paging.select_pending_works(
        pages, allocations.filter(pending_count > 0), metrics["pages"], rules
    )
    ledger = allocations.withColumn("landed", greatest("landed", "takes"))
    sink.deliver(
        works.drop("position"),
        ledger,
        metrics["withdrawing"] > 0,
        rules.records_per_file,
    )
    release(page_metadata, allocations)
    return metrics["works"]


def backfill_from_pages(pages: DataFrame, target_path: str) -> DataFrame:
    """Append all works from parseable pages as JSON Lines, with no window or cap, and read the target back."""
    append_json_lines(paging.explode_pages(pages), target_path)
    return pages.sparkSession.read.schema(BACKFILLED_WORK_SCHEMA).json(target_path)


def _changed_run_metadata(
    runs: DataFrame, pages: DataFrame, ledger: DataFrame, rules: IngestRules
) -> DataFrame | None:
    """Return all page metadata for runs with a page not yet in the ledger, or None if there are no such runs."""
    keys = (
        pages.select(*PAGE_KEY)
        .distinct()
        .join(ledger, PAGE_KEY, "anti")
        .join(runs, "run_id", "semi")
    )
    new_keys, bounds = materialize_with_metrics(
        keys, "new-pages", first=F.min("run_id"), last=F.max("run_id")
    )
    if bounds["first"] is None:
        return None
    in_range = col("run_id").between(bounds["first"], bounds["last"])
    new_metadata = paging.extract_page_metadata(
        runs, pages.filter(in_range), rules
    ).join(new_keys, PAGE_KEY, "semi")
    existing_metadata = join_skewed(
        ledger.filter(in_range),
        new_keys.select("run_id").distinct(),
        ["run_id"],
        "semi",
    )
    return new_metadata.withColumn("landed", lit(0)).unionByName(
        existing_metadata.drop("taken_before", "takes")
    )
