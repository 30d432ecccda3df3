"""Small input tables for tests. All ids, names, email addresses and malformed text are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from canvass.sources.schemas import SCHEMAS, get_declared_types

HEADER = ["global_id", "sent_by", "name", "additional_cc"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sheet(*rows: list, header: list[str] = HEADER) -> str:
    """Build the JSON body of a sheet export."""
    return json.dumps({"values": [header, *rows]})


def listing(*ids) -> str:
    """Build the JSON body of a response that recommends `ids`."""
    return json.dumps({"recommended_users": [{"global_id": id_} for id_ in ids]})


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows, in the table's declared column order, as one Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in get_declared_types(table).items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a folder; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"no such tables: {list(rows)}"
    return str(folder)


def graph(
    applicants_by_job: dict[str, list[str]], when: datetime = at("2024-02-01")
) -> dict[str, list]:
    """Build the `jobs`, `users` and `job_applications` tables from each job's applicants."""
    users = sorted(
        {user for applicants in applicants_by_job.values() for user in applicants}
    )
    user_keys = {user: user_key for user_key, user in enumerate(users)}
    return {
        "jobs": [(job_key, job, job) for job_key, job in enumerate(applicants_by_job)],
        "users": list(enumerate(users)),
        "job_applications": [
            (job_key, user_keys[user], when, when)
            for job_key, applicants in enumerate(applicants_by_job.values())
            for user in applicants
        ],
    }


_JOBS = [f"J{i:09d}" for i in range(24)] + [
    "",
    "j000000001",
    "J' --",
    "Jé",
    "J😀",
    "J￮",
]
_PEOPLE = [f"U{i}" for i in range(260)]
_EDGE_CASE_PEOPLE = [
    "",
    " ",
    "u1",
    "U 1",
    "U1,b",
    'U"1',
    "U\\1",
    "[U]",
    "U\n",
    "7",
    "null",
    "😀",
    "￮",
]
_MISTYPED_JOB_IDS = [
    "J00000000",
    "J000000003 ",
    " j000000004",
    "J0000",
    "tbc",
    "\t",
    "J00000002",
]
_EMAIL_FIELDS = [
    "",
    None,
    "a@x.example",
    " A@x.example ",
    "b@x.example;a@x.example, B@x.example,",
]
_TITLES = [
    None,
    "",
    " ",
    "Cook",
    " cook\t",
    "CAFÉ  Cook",
    "café cook",
    "Clerk",
    "Cook ",
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    "7",
    '{"values": [["a"',
    "{} {}",
    '"{}"',
]


def awkward(seed: int) -> dict[str, list]:
    """Generate tables with nulls, duplicates, ties, orphaned ids, hot keys and boundary timestamps."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_job_id() -> str:
        return _JOBS[0] if rng.random() < 0.35 else choice([*_JOBS, "deleted job"])

    def random_user_id() -> str:
        return choice(
            choice(
                [
                    ["U0", "U1"],
                    _PEOPLE[:12],
                    _EDGE_CASE_PEOPLE,
                    _PEOPLE,
                    _PEOPLE,
                    ["gone"],
                ]
            )
        )

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_date() -> date:
        start = choice([date(2024, 3, 4), date(2024, 5, 18)])
        return start + timedelta(choice([0, 0, 1, 6, 7, 13, 14, 14, 15, 28, 44, 56]))

    def random_timestamp(base_date: date | None = None) -> datetime:
        seconds = choice([0, 0, 0, 10, 20, 60, 120, 900, 3600, 86_399])
        offset = timedelta(seconds=seconds, microseconds=choice([0, 0, 0, -1, 1]))
        return at(f"{base_date or random_date()}") + offset

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_export_body() -> str | None:
        if rng.random() < 0.2:
            values = choice(
                [None, [], "x", [None], [[]], [HEADER[1:]], [HEADER, []], [HEADER, "x"]]
            )
            return choice(
                [choice(_MALFORMED_BODIES), "{}", json.dumps({"values": values})]
            )
        header = rng.sample([*HEADER, "notes", "name", "global_id"], 7)
        rows = [
            [
                choice(_JOBS[:4] + ["", "tbc"]) if column == "global_id" else cell_value
                for column in header
            ]
            for cell_value in rng.choices(
                [" A@x.example", "", "Ü"], [8, 1, 1], k=rng.randint(0, 6)
            )
        ]
        min_width = header.index("global_id") + 1
        ragged_rows = [
            (row + ["surplus"])[: choice([min_width, 7, 7, 8])] for row in rows
        ]
        return sheet(*ragged_rows, header=header)

    def make_response(job_id: str) -> tuple:
        if job_id != _JOBS[0] and rng.random() < 0.35:
            users = choice(
                [None, "", {}, [], [None], ["U1"], [{}, {"Global_ID": "U1"}], [[]]]
            )
            body = choice(
                [
                    choice(_MALFORMED_BODIES),
                    "{}",
                    json.dumps({"recommended_users": users}),
                ]
            )
            return (
                job_id,
                choice([200, 200, 200, 399, 400, None]),
                body,
                choice([None, "timed out"]),
            )
        edge_case_ids = [None, 0, False, [], {}, "0", "false", 7, True, 1.5, [1, "a"]]
        length = 600 if job_id == _JOBS[0] else rng.randint(1, 20)
        ids = [
            choice(edge_case_ids) if rng.random() < 0.2 else random_user_id()
            for _ in range(length)
        ]
        return job_id, 200, listing(*ids), None

    def make_receipts(run_id: str, run_date: date, count: int) -> list[tuple]:
        keys = dict.fromkeys(
            (random_job_id(), rng.randint(1, 25)) for _ in range(count)
        )
        statuses = [200, 200, 204, 299, 199, 300, 500, None]
        return [
            (
                run_id,
                *key,
                random_user_id(),
                choice(statuses),
                None,
                None,
                random_timestamp(run_date),
            )
            for key in keys
        ]

    job_ids = [*_JOBS, _JOBS[0], _JOBS[2], None]
    user_ids = [*_PEOPLE, *_EDGE_CASE_PEOPLE, "U3", None]
    cold_start_jobs = {_JOBS[i] for i in (5, 6, 7, 8, 9)}

    def pick_surrogate_key(global_id: str, ids: list) -> int:
        matching_keys = [
            i
            for i, id_ in enumerate(ids)
            if id_ == global_id and id_ not in cold_start_jobs
        ]
        return choice(matching_keys or [-1, len(ids) - 1])

    fault_pairs = dict.fromkeys((random_job_id(), random_user_id()) for _ in range(60))
    score_values = [
        0.0,
        -0.0,
        0.5,
        0.5,
        0.25,
        1.0,
        -2.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    nationalities = ["Malaysian"] * 6 + ["", "", None, " ", "malaysian", "Other"]
    runs = [("run-20240701", date(2024, 7, 1), 30), ("hot/run", date(2024, 3, 4), 200)]
    runs += [(f"run {i}", random_date(), rng.randint(1, 30)) for i in range(14)]
    return {
        "jobs": [(i, id_, choice(_TITLES)) for i, id_ in enumerate(job_ids)],
        "users": list(enumerate(user_ids)),
        "staff": [("U2",), ("U2",), (None,), ("u1",), ("U 1",), ("nobody",)],
        "worklist_rows": [
            (
                row_no,
                id_,
                choice(_EMAIL_FIELDS),
                choice([None, "", 'Zoë "Z"']),
                choice(_EMAIL_FIELDS),
            )
            for row_no, id_ in zip(
                rng.sample(range(-5, 500), 60),
                [*_MISTYPED_JOB_IDS, None, _JOBS[0], *rng.choices(_JOBS, k=50)],
            )
        ],
        "sheet_exports": [
            (
                i,
                choice(["hot", "hot", "a/b", "", "s1", "s2"]),
                random_timestamp(),
                make_export_body(),
            )
            for i in range(90)
        ],
        "job_applications": add_duplicates(
            [
                (
                    maybe_null(pick_surrogate_key(random_job_id(), job_ids)),
                    maybe_null(pick_surrogate_key(random_user_id(), user_ids)),
                    maybe_null(random_timestamp()),
                    random_timestamp(),
                )
                for _ in range(420)
            ]
        ),
        "rec_history": add_duplicates(
            [
                (random_job_id(), random_date(), maybe_null(random_user_id()))
                for _ in range(260)
            ]
        ),
        "scores": add_duplicates(
            [
                (
                    maybe_null(random_job_id()),
                    maybe_null(random_user_id()),
                    choice(nationalities),
                    choice(score_values),
                )
                for _ in range(4000)
            ]
        ),
        "responses": [
            make_response(job_id)
            for job_id in [*_JOBS[:20], *_JOBS[23:], "deleted job"]
        ],
        "webhook_faults": [
            (*pair, choice([None, 500, 429]), choice([None, "reset"]))
            for pair in fault_pairs
        ],
        "receipts": add_duplicates(
            [row for run in runs for row in make_receipts(*run)]
        ),
        "versioned_scores": add_duplicates(
            [
                (
                    maybe_null(random_job_id()),
                    maybe_null(random_user_id()),
                    choice(nationalities),
                    choice(score_values),
                    version,
                )
                for version in rng.choices(
                    ["v1.2", "v1.3"] * 4 + ["v1.1", "V1.3", None], k=4000
                )
            ]
        ),
        "webhook_hops": [
            (
                *pair,
                hop,
                307 if hop < last_hop else choice([200, 308, 500, None]),
                choice([0, 7, 90_000]),
            )
            for pair in dict.fromkeys(
                (choice(_JOBS[1:]), random_user_id()) for _ in range(300)
            )
            for last_hop in [choice([1, 1, 2, 3, 30, 31, 32])]
            for hop in range(1, last_hop + 1)
            if rng.random() < 0.99
        ],
    }
