"""Extract works from stored pages of the works API.

An ingest run reads its pages in order until it hits a stop condition: invalid JSON, an empty page, the cap
on works, or a missing next cursor. This pagination loop is expressed as running totals over per-page
metadata, so that all runs, and all pages within a run, are decoded in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    posexplode,
    to_date,
    when,
    zeroifnull,
)

from tarnhouse.functions.dates import in_lookback, lookback_label, parse_date
from tarnhouse.functions.json_text import parse_json_object
from tarnhouse.operators.relational import top_k_per_group, with_column_once
from tarnhouse.operators.skew import (
    HotKeys,
    broadcast_if_small,
    fits_broadcast,
    with_group_aggregates,
)
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics
from tarnhouse.schemas import WORK_SCHEMA

PAGE_KEY = ["run_id", "page_no"]

_BYTES_PER_PAGE_ENTRY = 96


@dataclass(frozen=True)
class IngestRules:
    """Ingest limits: a run ingests up to ``cap`` works published in the ``days`` before it started.

    Works are landed in batches of ``records_per_file``. Increase it for a large backlog to avoid small files.
    """

    cap: int = 200
    days: int = 30
    records_per_file: int = 500


DEFAULT_INGEST_RULES = IngestRules()


def decode_pages(pages: DataFrame, work_schema: str = WORK_SCHEMA) -> DataFrame:
    """Replace ``body`` with its parsed ``results`` and the flags ``has_cursor`` and ``bad`` (invalid JSON)."""
    schema = f"meta STRUCT<next_cursor: STRING>, results ARRAY<STRUCT<{work_schema}>>"
    decoded = with_column_once(pages, "body", parse_json_object(col("body"), schema))
    page_columns = {
        "bad": col("body").isNull(),
        "has_cursor": coalesce(col("body.meta.next_cursor") != "", lit(False)),
        "results": coalesce("body.results", array()),
    }
    return decoded.withColumns(page_columns).drop("body")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per page. Duplicates are detected from the keys alone, and only their bodies are shuffled."""
    duplicate_keys = (
        pages.groupBy(*PAGE_KEY).count().filter("count > 1").select(*PAGE_KEY)
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, "repeated-pages", pages=count("*")
    )
    if not metrics["pages"]:
        return pages
    duplicate_keys = broadcast_if_small(
        duplicate_keys, metrics["pages"] * _BYTES_PER_PAGE_ENTRY
    )
    deduplicated = pages.join(duplicate_keys, PAGE_KEY, "semi").dropDuplicates(PAGE_KEY)
    return pages.join(duplicate_keys, PAGE_KEY, "anti").unionByName(deduplicated)


def explode_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return one row per work on each parseable page, with its ``position`` on the page."""
    exploded = decode_pages(deduplicate_pages(pages)).select(
        *PAGE_KEY, posexplode("results")
    )
    return exploded.select(*PAGE_KEY, (col("pos") + 1).alias("position"), "col.*")


def extract_page_metadata(
    runs: DataFrame, pages: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Return compact metadata for each distinct page of a known run, enough to replay the run's pagination."""
    return _extract_page_metadata(runs, pages, HotKeys.of(pages, "run_id"), rules)


def with_page_allocations(
    page_metadata: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Add the number of recent works ingested from each page (``takes``) and before it (``taken_before``).

    Both are 0 for a failed run.
    """
    allocated_count = least("recent", rules.cap - col("taken_before")).alias("takes")
    allocations = (
        _contributing_or_stop_pages(page_metadata, rules)
        .filter(~_has_failed())
        .select(*PAGE_KEY, "taken_before", allocated_count)
    )
    counts = {name: zeroifnull(name).cast("int") for name in ("taken_before", "takes")}
    return page_metadata.join(allocations, PAGE_KEY, "left").withColumns(counts)


def select_pending_works(
    pages: DataFrame,
    allocations: DataFrame,
    allocation_count: int,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    work_schema: str = WORK_SCHEMA,
) -> DataFrame:
    """Return the works allocated from the ``allocation_count`` given pages that have not yet ``landed``.

    ``slot`` is a work's position among its page's recent works and ``position`` is its position in the run.
    If ``allocations`` is small it is broadcast, so only the matching pages are decoded. Otherwise all pages are
    decoded before the join to avoid shuffling their bodies.
    """
    unique_pages = deduplicate_pages(pages)
    allocations = allocations.select(
        *PAGE_KEY, "as_of", "taken_before", "takes", "landed"
    )
    if fits_broadcast(allocation_count * _BYTES_PER_PAGE_ENTRY):
        decoded = decode_pages(
            unique_pages.join(broadcast(allocations), PAGE_KEY), work_schema
        )
    else:
        decoded = decode_pages(unique_pages, work_schema).join(
            allocations.hint("shuffle_hash"), PAGE_KEY
        )
    exploded = decoded.select(
        *PAGE_KEY, "taken_before", "takes", "landed", posexplode(_recent_results(rules))
    )
    slot = col("pos") + 1
    pending = exploded.filter((slot > col("landed")) & (slot <= col("takes")))
    return pending.select(
        *PAGE_KEY,
        slot.alias("slot"),
        (col("taken_before") + slot).alias("position"),
        "col.*",
    )


def ingested_works(
    runs: DataFrame,
    pages: DataFrame,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    work_schema: str = WORK_SCHEMA,
) -> DataFrame:
    """Return all works ingested by each run, with their ``position`` in the run."""
    allocations = with_page_allocations(
        materialize(extract_page_metadata(runs, pages, rules), "page-facts"), rules
    ).filter("takes > 0")
    allocations, metrics = materialize_with_metrics(
        allocations.withColumn("landed", lit(0)), "shares", pages=count("*")
    )
    return select_pending_works(
        pages, allocations, metrics["pages"], rules, work_schema
    ).drop("page_no", "slot")


def ingest_run_summary(
    runs: DataFrame, pages: DataFrame, rules: IngestRules = DEFAULT_INGEST_RULES
) -> DataFrame:
    """Return each run's status, ingested record count, date range, pages read and stop reason."""
    hot_run_keys = HotKeys.of(pages, "run_id")
    page_metadata = materialize(
        _extract_page_metadata(runs, pages, hot_run_keys, rules), "page-facts"
    )
    stop_pages = _contributing_or_stop_pages(page_metadata, rules).filter(
        col("page_no") == col("stop_page")
    )
    pages_read = hot_run_keys.join(
        page_metadata, stop_pages.select("run_id", "stop_page", "stop_reason"), "left"
    ).filter(_is_read())
    totals = pages_read.groupBy("run_id", "stop_reason").agg(
        count("*").alias("pages"), F.sum("recent").alias("works")
    )

    ingested_count = least(zeroifnull("works"), lit(rules.cap))
    return runs.join(totals, "run_id", "left").select(
        "run_id",
        when(_has_failed(), "failed").otherwise("success").alias("status"),
        when(_has_failed(), 0).otherwise(ingested_count).alias("records_ingested"),
        lookback_label(to_date("started_at"), rules.days).alias("date_range"),
        zeroifnull("pages").alias("pages_read"),
        coalesce("stop_reason", lit("no_more_pages")).alias("stop_reason"),
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``bad`` and ``final`` flags and its number of ``works``."""
    work_count = array_size("results")
    is_final = ~col("bad") & ((work_count == 0) | ~col("has_cursor"))
    return decode_pages(pages, "id STRING").select(
        *PAGE_KEY, "bad", is_final.alias("final"), work_count.alias("works")
    )


def paging_progress(page_summaries: DataFrame) -> DataFrame:
    """Aggregate distinct page summaries per run, flagging whether all pages up to the final one arrived intact."""
    pages = with_group_aggregates(
        page_summaries, ["run_id"], final_page=F.min(when(col("final"), col("page_no")))
    )
    is_required_and_valid = col("page_no").between(1, col("final_page")) & ~col("bad")
    return pages.groupBy("run_id").agg(
        count("*").alias("pages"),
        count_if("bad").alias("bad_pages"),
        F.sum("works").alias("works"),
        F.min("final_page").alias("final_page"),
        coalesce(
            count_if(is_required_and_valid) >= F.min("final_page"), lit(False)
        ).alias("complete"),
    )


def _recent_results(rules: IngestRules) -> Column:
    return F.filter(
        "results",
        lambda work: in_lookback(
            parse_date(work["publication_date"]), col("as_of"), rules.days
        ),
    )


def _extract_page_metadata(
    runs: DataFrame, pages: DataFrame, hot_run_keys: HotKeys, rules: IngestRules
) -> DataFrame:
    """Extract page metadata, dropping the page bodies before any shuffle."""
    run_dates = runs.select("run_id", to_date("started_at").alias("as_of"))
    joined = hot_run_keys.join(
        decode_pages(pages, "publication_date STRING"), run_dates
    )
    page_metadata = joined.select(
        *PAGE_KEY,
        "as_of",
        "bad",
        "has_cursor",
        (array_size("results") == 0).alias("empty"),
        array_size(_recent_results(rules)).alias("recent"),
    )
    return page_metadata.distinct()


def _contributing_or_stop_pages(
    page_metadata: DataFrame, rules: IngestRules
) -> DataFrame:
    """Return the pages read by each run that either contribute works or stop the run.

    Adds the running total ``taken_before`` and the run's ``stop_page`` and ``stop_reason``, if any.
    A run ends after at most ``cap`` such pages, which bounds the size of its window partition.
    """
    candidates = page_metadata.filter(
        (col("recent") > 0) | col("empty") | ~col("has_cursor")
    )
    first_pages = top_k_per_group(candidates, ["run_id"], [col("page_no")], rules.cap)
    run_window = Window.partitionBy("run_id")
    cumulative = first_pages.withColumn(
        "taken_before",
        F.sum("recent").over(run_window.orderBy("page_no")) - col("recent"),
    )

    reason = (
        when(col("bad"), "bad_page")
        .when(col("empty"), "empty_page")
        .when(col("taken_before") + col("recent") >= rules.cap, "cap")
        .when(~col("has_cursor"), "no_cursor")
    )
    stopping_page = when(reason.isNotNull(), col("page_no"))
    stop_columns = {
        "stop_page": F.min(stopping_page).over(run_window),
        "stop_reason": min_by(reason, stopping_page).over(run_window),
    }
    return cumulative.withColumns(stop_columns).filter(_is_read())


def _is_read() -> Column:
    return col("stop_page").isNull() | (col("page_no") <= col("stop_page"))


def _has_failed() -> Column:
    return col("stop_reason").eqNullSafe("bad_page")
