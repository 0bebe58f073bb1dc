"""Properties of the physical plans that matter at scale and that small data would never reveal."""

import inspect
import re
from functools import partial
from itertools import chain

import pytest

from tarnhouse.operators import cleaning, paging, reports
from tarnhouse.queries import crossings, loading, quality, works
from tarnhouse.queries.listing import all_queries
from tarnhouse.runtime.session import run_concurrently
from tarnhouse.schemas import WORK_SCHEMA
from tarnhouse.sources.json_lines import decode_lines
from tarnhouse.sources.raw_tables import read_raw_table
from tests.support import get_physical_plan

REPORT_QUERIES = [
    query
    for query in all_queries().values()
    if inspect.getmodule(query) in (crossings, works, quality)
]

FEED_RECORD_FIELDS = "record_id ingest_ts id title publication_date cited_by_count"


def get_scanned_columns(rows) -> set[str]:
    """The names of all fields, nested ones too, that the plan's scans read."""
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(rows))),
        )
    )


def steps(rows, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_physical_plan(rows), re.MULTILINE))


@pytest.mark.parametrize(
    ("clean", "table"),
    [(cleaning.clean_crossings, "crossings_raw"), (cleaning.clean_works, "works_raw")],
)
def test_cleaning_is_one_pass_with_its_null_checks_in_the_scan(
    spark, sample_dir, clean, table
):
    cleaned = clean(read_raw_table(spark, sample_dir, table))
    assert (steps(cleaned, "Scan"), steps(cleaned, "Exchange")) == (1, 0)
    assert "PushedFilters: [IsNotNull" in get_physical_plan(cleaned)


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (crossings.yearly_crossings, "port_name date_text value_text"),
        (crossings.busiest_ports, "port_name state date_text value_text"),
        (quality.refetch_rate_by_day, "record_id ingest_ts id"),
        (works.citation_growth, FEED_RECORD_FIELDS),
        (works.author_impact, f"{FEED_RECORD_FIELDS} authorships author display_name"),
    ],
)
def test_only_the_needed_fields_are_read(spark, sample_dir, query, needed):
    assert get_scanned_columns(query(spark, sample_dir)) == set(needed.split())


def test_json_is_parsed_once_per_row(spark, sample_dir):
    cleaned = cleaning.clean_works(
        decode_lines(read_raw_table(spark, sample_dir, "work_json_lines"), WORK_SCHEMA)
    )
    unpacked = paging.explode_pages(read_raw_table(spark, sample_dir, "api_pages"))
    assert [
        get_physical_plan(rows).count("from_json") for rows in (cleaned, unpacked)
    ] == [1, 1]


def test_top_lists_are_cut_before_the_shuffle(spark, sample_dir):
    assert (
        steps(crossings.busiest_ports(spark, sample_dir), "TakeOrderedAndProject") == 1
    )
    for query in (works.top_cited_per_concept, crossings.top_ports_per_year):
        assert re.search(
            r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
        )


def test_only_contenders_for_the_most_cited_are_read_from_a_stored_table(
    spark, sample_dir
):
    most_cited = reports.top_cited_works(loading.clean_works(spark, sample_dir))
    assert "GreaterThanOrEqual(cited_by_count" in get_physical_plan(most_cited)


def test_the_most_cited_of_the_raw_feed_are_one_lazy_plan(spark, sample_dir):
    assert "Subquery" in get_physical_plan(works.top_cited_works(spark, sample_dir))


def test_no_report_needs_a_cross_join_or_python_per_row(spark, empty_dir):
    def unwanted_steps(query) -> list[str]:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = re.findall(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(query(session, empty_dir)),
        )
        return [f"{query.__name__}: {step}" for step in found]

    assert not list(
        chain(
            *run_concurrently(
                spark, *(partial(unwanted_steps, query) for query in REPORT_QUERIES)
            )
        )
    )
