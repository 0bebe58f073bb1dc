"""Factories for raw test records. All names, titles and counts in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.schemas import RAW_TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 1, 15, 12)

_record_ids = count(1)


def make_crossing(
    port_name="Alder", date_text="03/2020", value_text="10", **overrides
) -> dict:
    defaults = {
        "state": "North",
        "port_code": 1,
        "border": "Northern",
        "measure": "Cars",
    }
    defaults |= {"latitude": 1.0, "longitude": 2.0}
    return {
        "port_name": port_name,
        "date_text": date_text,
        "value_text": value_text,
        **defaults,
        **overrides,
    }


def make_authorship(name: str | None, *institutions: str, country: str = "XA") -> dict:
    affiliations = [
        {"display_name": institution, "country_code": country}
        for institution in institutions
    ]
    return {"author": {"display_name": name}, "institutions": affiliations}


def make_work(work_id="W1", authors: Iterable[str] = (), **overrides) -> dict:
    """Build a work record in the API response format."""
    defaults = {
        "title": "A title",
        "publication_date": "2026-01-10",
        "cited_by_count": 0,
    }
    return {
        "id": work_id,
        **defaults,
        "authorships": [make_authorship(name) for name in authors],
        **overrides,
    }


def make_feed_record(
    work_id="W1", authors: Iterable[str] = (), minute: float = 0, **overrides
) -> dict:
    """Build a feed record for a work ingested ``minute`` minutes after ``BASE_TIMESTAMP``."""
    ingest_metadata = {
        "record_id": next(_record_ids),
        "ingest_ts": BASE_TIMESTAMP + timedelta(minutes=minute),
    }
    return ingest_metadata | make_work(work_id, authors, **overrides)


def run(
    run_id: int, started_at: datetime = BASE_TIMESTAMP, started_by: str = "schedule"
) -> dict:
    return {"run_id": run_id, "started_at": started_at, "started_by": started_by}


def make_api_page(
    run_id: int, page_no: int, works: int | list | None, cursor: str | None = "next"
) -> dict:
    """Build a stored API page containing ``works``, or that many recent works if it is an integer."""
    results = (
        [make_work(f"W{page_no}-{n}") for n in range(works)]
        if isinstance(works, int)
        else works
    )
    body = json.dumps({"meta": {"next_cursor": cursor}, "results": results})
    return {"run_id": run_id, "page_no": page_no, "body": body}


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[table_name]))
    )


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the raw table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows),
        StructType.fromDDL(RAW_TABLE_SCHEMAS[table_name]),
    )


def deliver(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a raw table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
