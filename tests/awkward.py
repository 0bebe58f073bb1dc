"""Generate raw tables consisting mostly of edge-case values and duplicate keys.

All content, including the deliberately malformed CSV and JSON text, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.rows import make_api_page, run

# Close to a North American daylight saving time transition, which must not affect any result.
START = datetime(2026, 3, 7, 22)

PORTS = [
    "Alder",
    "ALDER",
    " Alder ",
    "Al,der",
    'The "Gate"',
    "Zoë",
    "Zoë",
    "￮",
    "\U0001f30d",
    "",
    None,
]
PORTS += [f"Port {n}" for n in range(4)]
BAD_DATES = [
    *[
        "Mar 2020",
        "3/2020",
        "13/2020",
        "00/2020",
        "2021-02-30",
        "2020-3-5",
        " 03/2020",
        "03/2020 ",
        "03/2020\n",
    ],
    *[
        "2020-03-15 00:00:00",
        "2020-03-1T",
        "2020-03-1 ",
        "3 /2020",
        "March  2020",
        "March 20",
        "March-2020",
    ],
    *["+020-03-01", "03/+202", "unknown", "", None],
]
VALUES = [
    *[
        "12.7",
        "-12.7",
        "-5",
        "+12",
        " 7 ",
        "1e3",
        "1.5E1",
        ".5",
        "5.",
        "007",
        "0",
        "1,234",
        "n/a",
        "NaN",
        "Infinity",
    ],
    *[
        "1d",
        "0x10",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "2147483647.9",
        "1e400",
        "",
        "-",
        None,
    ],
]
COORDINATES = [
    (1.5, 2.5),
    (1.5, 3.5),
    (0.0, 0.0),
    (-0.0, 4.0),
    (91.0, 2.0),
    (float("nan"), 1.0),
    (None, 2.5),
    (None, None),
]
POINTS = ["POINT (2.5 1.5)", "POINT (2.50005 1.5)", "POINT (0 0)"]
POINTS += ["POINT(2.5 1.5)", "POINT (2. 1)", "POINT (x y)", "", None]

AUTHORS = [
    "Ana Lind",
    "ana lind",
    "Lind, A.",
    "Bo; Berg",
    "Zoë",
    "Zoë",
    "￮",
    "\U0001f30d",
    "",
    None,
]
AUTHORS += [f"Author {n}" for n in range(25)]
INSTITUTION_NAMES = [
    "North College",
    "north college",
    "College, West; East",
    "",
    None,
    *(f"Lab {n}" for n in range(8)),
]
TITLES = [
    "Tides",
    "Tides",
    "tides",
    'On "quotes"\\',
    "Tab\tand\r\nbreak",
    " \U0001f30d",
    "Long " * 900,
    "",
    None,
]
WORK_DATES = [
    "2026-03-01",
    "2026-02-05",
    "2026-02-06",
    "2026-03-07",
    "2026-03-08",
    "2026-01-31",
]
WORK_DATES += ["2025-11-30", "1500-02-28"]
WORK_DATES = [
    *WORK_DATES * 3,
    "2030-01-01",
    "2026-02-30",
    "2026-3-1",
    " 2026-03-01",
    "2026-03-01T00:00",
    "",
    None,
]
CITATION_COUNTS = [0, 0, 1, 1, 2, 5, 5, 40, -3, 2**31 - 1, -(2**31), 2**31, None]
INVALID_JSON_OBJECTS = [
    "null",
    "[]",
    '[{"title": "t"}]',
    "42",
    "upstream gave up",
    '{"title": "cut',
    "{'title': 't'}",
]

CSV_HEADERS = [
    "Port Name,State,Port Code,Border,Date,Measure,Value,Latitude,Longitude,Point",
    "Value,Date,Port Name",
    '"Port Name",Date,Value,"Note, ""free""",Remarks,Port Code,Latitude',
    "State,Border",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "crossings_raw": _add_skewed_duplicates(
            rng, [_generate_crossing(rng) for _ in range(2500)]
        ),
        "crossing_revisions": [
            {
                "revision_id": n,
                "uploaded_at": START + timedelta(hours=rng.randrange(3)),
                **_generate_crossing(rng),
            }
            for n in range(400)
        ],
        "crossing_csv_lines": _generate_csv_lines(rng),
        "works_raw": _add_skewed_duplicates(
            rng, [_generate_feed_record(rng, n) for n in range(700)]
        ),
        "work_json_lines": _generate_json_lines(rng),
        "ingest_runs": [
            run(
                n,
                _generate_timestamp(rng),
                rng.choice(["schedule", "workflow", "Schedule"]),
            )
            for n in range(40)
        ],
        "api_pages": _add_skewed_duplicates(rng, _generate_api_pages(rng)),
        "job_runs": _add_skewed_duplicates(
            rng, [_generate_job_run(rng) for _ in range(600)]
        ),
    }


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, and add skew by repeating one row until it is about a third of the table."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_timestamp(rng: random.Random) -> datetime:
    seconds = rng.choice([0, 0, 0.000001, 59.999999, 299.999999, 300, 3599])
    return START + timedelta(
        hours=rng.choice([*range(9), 30, 168, 169, 172, 400]), seconds=seconds
    )


def _generate_crossing(rng: random.Random) -> dict:
    year = rng.choice([2012, *range(2014, 2021)])
    month, month_name = rng.choice([(1, "JANUARY"), (2, "february"), (5, "May")])
    dates = [
        f"{month:02d}/{year}",
        f"{month_name} {year}",
        f"{year}-{month:02d}-01",
        f"{year}-{month:02d}-29",
    ]
    latitude, longitude = rng.choice(COORDINATES)
    return {
        "port_name": rng.choice([*PORTS, *["Alder"] * 7]),
        "state": rng.choice(["North", "North", "North", 'So,"uth ', "", None]),
        "port_code": rng.choice([1, 2**40, None]),
        "border": rng.choice(["Northern", "Southern", None]),
        "date_text": rng.choice(dates if rng.random() < 0.8 else BAD_DATES),
        "measure": rng.choice(["Cars", "Cars", None]),
        "value_text": (
            str(rng.choice([1, 10, 10, 100]))
            if rng.random() < 0.6
            else rng.choice(VALUES)
        ),
        "latitude": latitude,
        "longitude": longitude,
        "point_text": rng.choice(POINTS),
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None or value != value else str(value).replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.1
            else text
        )

    def generate_line(header_index: int) -> str:
        row = _generate_crossing(rng)
        port = row["port_name"]
        date = row["date_text"]
        value = row["value_text"]
        values = [
            list(row.values()),
            [value, date, port],
            [
                port,
                "2020-02-29",
                rng.choice([1, 2**40]),
                "back\\slash",
                rng.choice(["ok", None]),
                "+7",
                "1e1",
            ],
            ["#North", None],
        ][header_index]
        return ",".join(
            map(
                format_field,
                rng.choice([values, values, values, values[:-1], [*values, "surplus"]]),
            )
        )

    files = {
        f"upload {n}.csv": [header, *(generate_line(n) for _ in range(80)), ""]
        for n, header in enumerate(CSV_HEADERS)
    }
    files["only header.csv"] = [CSV_HEADERS[0]]
    files["late header.csv"] = [
        "",
        "  ",
        CSV_HEADERS[1],
        generate_line(1),
        CSV_HEADERS[1],
        "3,05/2020,Alder",
    ]
    files["blank.csv"] = [""]
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_nullable_list(
    rng: random.Random, item_factory, max_length: int
) -> list | None:
    """Generate a list that may be null, be empty or contain nulls."""
    if rng.random() < 0.08:
        return None
    return [
        item_factory() if rng.random() < 0.93 else None
        for _ in range(rng.randint(0, max_length))
    ]


def _generate_work(rng: random.Random) -> dict:
    def generate_institution() -> dict:
        return {
            "display_name": rng.choice(INSTITUTION_NAMES),
            "country_code": rng.choice(["XA", "XB", "xa", "", None]),
        }

    def generate_authorship() -> dict:
        author = {"display_name": rng.choice(AUTHORS)} if rng.random() < 0.95 else None
        return {
            "author": author,
            "institutions": _generate_nullable_list(rng, generate_institution, 2),
        }

    open_access = {
        "is_oa": rng.choice([True, False, None]),
        "oa_status": rng.choice(["gold", "gold", "", None]),
    }
    return {
        "id": rng.choice(
            ["W0", "W0", "w0", "", None, *(f"W{rng.randrange(90)}" for _ in range(6))]
        ),
        "title": rng.choice(TITLES),
        "publication_date": rng.choice(WORK_DATES),
        "doi": rng.choice(
            [
                f"10/a{rng.randrange(400)}",
                f" 10/A{rng.randrange(400)} ",
                "",
                " ",
                None,
                None,
                None,
            ]
        ),
        "authorships": _generate_nullable_list(rng, generate_authorship, 4),
        "concepts": _generate_nullable_list(
            rng,
            lambda: {"display_name": rng.choice(["Tides", "tides", "Rocks", "", None])},
            3,
        ),
        "open_access": rng.choice([open_access, open_access, None]),
        "cited_by_count": rng.choice(CITATION_COUNTS),
    }


def _generate_feed_record(rng: random.Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "ingest_ts": _generate_timestamp(rng),
        **_generate_work(rng),
    }


def _generate_json_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = {
            name: value
            for name, value in _generate_work(rng).items()
            if rng.random() < 0.95
        }
        extra_fields = {"volume": rng.choice([1, "", None]), "Volume": 1.0, "empty": []}
        extra_fields["mixed"] = rng.choice([[1], {"a": 1}])
        valid = json.dumps({**fields, **extra_fields}, ensure_ascii=rng.random() < 0.5)
        malformed = [
            *INVALID_JSON_OBJECTS,
            valid[:-1],
            f"{valid} tail",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"{valid}]",
        ]
        return rng.choice(
            [valid, f" {valid} "]
            if rng.random() < 0.7
            else [*malformed, "{}", "", "  ", "\t"]
        )

    paths = [
        "2026/03/01/04/a.json",
        "2026/03/01/b c.json",
        "2026/02/30/c.json",
        "2026/3/1/d.json",
    ]
    paths += ["2025/12/31/e.json", "f.json"]
    return [
        {"file_path": path, "line_no": line_no, "line_text": generate_line()}
        for path in paths
        for line_no in range(1, 70)
    ]


def _generate_api_pages(rng: random.Random) -> list[dict]:
    pages = [make_api_page(0, 1, 3)]
    for run_id in range(1, 44):
        for page_no in sorted(rng.sample(range(1, 7), rng.randint(0, 6))):
            works = [
                _generate_work(rng) if rng.random() < 0.98 else None
                for _ in range(rng.choice([2, 2, 40, 330]))
            ]
            page = make_api_page(
                run_id,
                page_no,
                rng.choice([*[works] * 12, [], None]),
                rng.choice([*"abcdefgh", "", None]),
            )
            if rng.random() < 0.12:
                page["body"] = rng.choice(
                    [
                        *INVALID_JSON_OBJECTS,
                        None,
                        "",
                        '{"error": "busy"}',
                        page["body"] + "x",
                    ]
                )
            pages.append(page)
    return pages


def _generate_job_run(rng: random.Random) -> dict:
    invalid_timestamps = [
        "2026-02-30T00:00:00Z",
        "2026-03-08T24:00:00Z",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00Z\n",
        "",
    ]
    return {
        "job_id": rng.choice(["border-clean", "works-clean"]),
        "run_timestamp": (
            f"{_generate_timestamp(rng):%Y-%m-%dT%H:%M:%SZ}"
            if rng.random() < 0.9
            else rng.choice(invalid_timestamps)
        ),
        "source_file": rng.choice(
            ["raw/a", "raw/a", "raw/A", f"raw/{rng.randrange(30)}"]
        ),
        "records_processed": rng.choice([100, 100, 1000, 0, None]),
        "records_cleaned": rng.choice([100, 95, 10, 0, None]),
        "processing_duration_seconds": rng.choice(
            ["1.5", "30", "1.", "-1", "1e2", " 2", "", None]
        ),
        "status": rng.choice(["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"]),
    }
