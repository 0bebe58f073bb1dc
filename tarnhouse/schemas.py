"""Explicit schemas for the lake's files, so that jobs can skip schema inference."""

# The eight fields retained for each work in the feed.
WORK_SCHEMA = """
    id STRING, title STRING, publication_date STRING, doi STRING,
    authorships ARRAY<STRUCT<
        author: STRUCT<display_name: STRING>,
        institutions: ARRAY<STRUCT<display_name: STRING, country_code: STRING>>>>,
    concepts ARRAY<STRUCT<display_name: STRING>>,
    open_access STRUCT<is_oa: BOOLEAN, oa_status: STRING>,
    cited_by_count BIGINT
"""

# Work records from the live feed, ingest runs and backfills, respectively.
FETCHED_WORK_SCHEMA = f"record_id BIGINT, ingest_ts TIMESTAMP_NTZ, {WORK_SCHEMA}"
INGESTED_WORK_SCHEMA = f"run_id BIGINT, page_no BIGINT, slot INT, {WORK_SCHEMA}"
BACKFILLED_WORK_SCHEMA = f"run_id BIGINT, page_no BIGINT, position INT, {WORK_SCHEMA}"

# Per-page ingest state. A run selects the first `takes` of a page's `recent` works; `landed` counts those written.
LEDGER_SCHEMA = """
    run_id BIGINT, page_no BIGINT, as_of DATE, bad BOOLEAN, has_cursor BOOLEAN, empty BOOLEAN, recent INT,
    taken_before INT, takes INT, landed INT
"""

CLEANED_WORK_SCHEMA = """
    work_id STRING, title STRING, publication_date DATE, cited_by_count INT, is_open_access BOOLEAN,
    open_access_status STRING, author_names STRING, institution_names STRING
"""

# Dates and counts remain strings until cleaning, so that unparseable values can be counted and quarantined.
RAW_CROSSING_SCHEMA = """
    port_name STRING, state STRING, port_code BIGINT, border STRING, date_text STRING,
    measure STRING, value_text STRING, latitude DOUBLE, longitude DOUBLE, point_text STRING
"""

CLEANED_CROSSING_SCHEMA = """
    port_name STRING, state STRING, port_code BIGINT, border STRING, date DATE,
    measure STRING, value INT, latitude DOUBLE, longitude DOUBLE
"""

RUN_LOG_SCHEMA = """
    job_id STRING, run_timestamp STRING, source_file STRING, records_processed BIGINT,
    records_cleaned BIGINT, processing_duration_seconds STRING, status STRING
"""

# Run log status values.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

RAW_TABLE_SCHEMAS = {
    "crossings_raw": RAW_CROSSING_SCHEMA,
    "crossing_revisions": f"revision_id BIGINT, uploaded_at TIMESTAMP_NTZ, {RAW_CROSSING_SCHEMA}",
    "crossing_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "works_raw": FETCHED_WORK_SCHEMA,
    "work_json_lines": "file_path STRING, line_no BIGINT, line_text STRING",
    "ingest_runs": "run_id BIGINT, started_at TIMESTAMP_NTZ, started_by STRING",
    "api_pages": "run_id BIGINT, page_no BIGINT, body STRING",
    "job_runs": RUN_LOG_SCHEMA,
}
