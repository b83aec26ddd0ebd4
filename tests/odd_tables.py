"""Small, fully synthetic input tables that consist mostly of edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa

from tests.builders import (
    INF,
    NAN,
    Trip,
    at,
    ingestion_attempt,
    make_source_table,
    to_parquet_bytes,
    trip,
    corrupt_data_pages,
)

FILE_NAMES = (
    "cabs_2023-01.parquet",
    "cabs_2023-03.parquet",
    "Cabs_2023-03.parquet",
    "cabs_2023-05.parquet ",
    "cabs_2023-13.parquet",
    "cabs_2023-02.parquet\n",
    "táxi_2022-12.parquet",
    "🚕_2023-04.PARQUET",
    "",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "1969-12-31 23:00:00.5",
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00",
    "2023-03-12 02:30",
    "2023-04-30 23:59:59.999999",
    "2023-05-01 00:00",
    "2023-05-31 23:59:59.999999",
    "2023-06-01 00:00",
    "2071-03-05 12:00",
)
NUMERIC_STRINGS = (
    *(
        None,
        "",
        "  ",
        "7",
        " +007 ",
        "-3",
        "1.5",
        ".5",
        "5.",
        ".",
        "1e3",
        "1E-2",
        "1e999",
        "e5",
    ),
    *(
        "NaN",
        "Infinity",
        "NULL",
        "1,5",
        "$4",
        "４２",
        "1d",
        "0x10",
        "7\n",
        "\t7",
        "1 2",
        "--1",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
)
TIMESTAMP_STRINGS = (
    *(
        None,
        "",
        "2023-03-12 02:30:00",
        " 2023-05-01T10:00:00.5 ",
        "2024-02-29 23:59:59.999999",
    ),
    *(
        "2023-02-30 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-01-01",
        "2023",
    ),
    *("2023-01-01 10:00:00.1234567", "2023-01-01 10:00:00Z", "2023-1-1 1:00:00"),
    *(
        "31/03/2023 19:45",
        "0000-00-00 00:00:00",
        "2023-01-01 10:00:00.",
        "2023-01-01 10:00:00\n",
    ),
)
RULES = (
    (30, "trip_records", "too_dear", "validity", "TOTAL_AMOUNT > 900", True),
    (
        10,
        "trip_records",
        "no_vendor",
        None,
        "vendor_id IS NULL -- set by the meter",
        True,
    ),
    (20, "trip_records", "too_dear", "validity", "total_amount > 50", True),
    (
        40,
        "trip_records",
        "it's short",
        None,
        "dropoff_ts < pickup_ts + INTERVAL '1' MINUTE",
        True,
    ),
    (50, "trip_records", "disabled", None, "true", False),
    (60, "trip_records", "unfinished", None, "total_amount > (", True),
    (70, "trip_records", "not_a_test", None, "total_amount + 1", True),
    (80, "trip_records", "unknown_column", None, "pickup_year = 2023", True),
    (90, "trip_records", "aggregate", None, "count(*) > 0", True),
    (100, "Trip_Records", "unknown_table", None, "true", True),
    (110, "orders", "no_customer", "completeness", "o_custkey IS NULL", True),
    (120, "lineitem", "no_quantity", "validity", "l_quantity <= 0", True),
)


def build_tables() -> dict[str, list]:
    rng = random.Random(7)
    trips = _generate_trips(rng, 2500, FILE_NAMES)
    trips += [trip("2023-02-14 09:00", vendor=2, file=FILE_NAMES[0])] * 1200
    trips += [
        trip(f"2023-04-09 {hour:02}:10", passengers=None) for hour in range(24)
    ] * 3
    rng.shuffle(trips)
    republished = _generate_trips(rng, 300, (*FILE_NAMES[1:4], "new_2023-03.parquet"))
    redelivered = (row for row in trips[:400] if row.source_file in FILE_NAMES[:2])
    republished += [row._replace(ingestion_run_id="run-3") for row in redelivered]
    feeds, files = _generate_landing_tables(rng)
    return {
        "trip_records": trips,
        "republished_trips": republished,
        "ingestion_log": _generate_ingestion_log(rng),
        "text_trips": [_generate_text_trip(rng) for _ in range(600)],
        "landing_feeds": feeds,
        "landed_files": files,
        "quality_rules": list(RULES),
        "orders": [_order(rng, key) for key in range(200)],
        "lineitem": [(1, 2.0), (1, None), (2, NAN)],
    }


def _generate_trips(
    rng: random.Random, count: int, files: tuple[str, ...]
) -> list[Trip]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    trips = []
    for _ in range(count):
        pickup = at("2023-01-01") + timedelta(seconds=rng.randrange(151 * 86400))
        outlier = {1: NAN, 2: INF}.get(pickup.month, 4000.0)
        row = trip(
            sample_value(pickup, *EDGE_CASE_TIMESTAMPS),
            sample_value(rng.randrange(60, 3000), None, 0, -5, 0.000001, 172_800),
            vendor=sample_value(rng.choice((1, 1, 2, 3)), None, -4, 2**62),
            passengers=sample_value(
                float(rng.randrange(1, 5)), None, -1.0, 0.0, -0.0, 1.5, NAN, INF
            ),
            amount=sample_value(
                rng.randrange(20, 240) / 4, None, -2.5, 0.0, -0.0, -INF, outlier
            ),
            file=rng.choice(files),
            run=sample_value("run-2", "run-1", "Run-2"),
            loaded=sample_value("2023-08-01", "2023-07-01"),
        )
        trips.append(row)
        if rng.random() < 0.05:
            trips.append(row._replace(source_file=rng.choice(files)))
        if rng.random() < 0.05 and row.total_amount:
            trips += [row._replace(total_amount=-row.total_amount)] * rng.randrange(
                1, 3
            )
    return trips


def _generate_ingestion_log(rng: random.Random) -> list[tuple]:
    rows = []
    for run_number in range(60):
        attempted_at = at("2023-06-01") + timedelta(minutes=20 * rng.randrange(40))
        for file in rng.sample(FILE_NAMES[:-1], 6):
            status = rng.choice(
                ("SUCCESS", "SUCCESS", "SUCCESS", "ERROR", "ERROR", "success")
            )
            checksum = rng.choice(("aa", "AA", "bbb", None))
            row = ingestion_attempt(
                file, f"run-{run_number}", attempted_at, status, checksum
            )
            rows += [row if rng.random() < 0.8 else (*row[:-1], None)] * rng.choice(
                (1, 1, 2)
            )
    rng.shuffle(rows)
    return rows


def _generate_text_trip(rng: random.Random) -> tuple:
    amount, vendor, passengers = (rng.choice(NUMERIC_STRINGS) for _ in range(3))
    timestamps = (rng.choice(TIMESTAMP_STRINGS), rng.choice(TIMESTAMP_STRINGS))
    return rng.choice(FILE_NAMES), "cash", amount, *timestamps, vendor, passengers, None


def _order(rng: random.Random, key: int) -> tuple:
    date = rng.choice(
        (None, "1995-12-31", "1996-01-01", "1998-07-04", "2000-12-31", "2001-01-01")
    )
    price = rng.choice(
        (None, -1.0, 0.0, 10.25, 99.5, NAN if date == "1998-07-04" else 3.0)
    )
    return key, rng.choice((None, 1, 2, 3)), "O", price, at(date), None


def _generate_landing_tables(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def make_table(**type_overrides: pa.DataType) -> pa.Table:
        rows = (
            row
            for row in _generate_trips(rng, 40, FILE_NAMES)
            if row.vendor_id != 2**62
        )
        finite_rows = (
            row for row in rows if all(abs(value or 0) < INF for value in row[3:5])
        )
        return make_source_table(
            finite_rows if type_overrides else rows, **type_overrides
        )

    def make_valid_parquet() -> bytes:
        return to_parquet_bytes(make_table(), row_group_size=16)

    def get_arrival_time(feed: str, month: int) -> datetime:
        return datetime(2023, month + (2 if "late" in feed else 1), 1)

    string_table = make_table(**dict.fromkeys(Trip._fields[:5], pa.string()))
    malformed_table = pa.table({name: ["?", ""] for name in string_table.column_names})
    drifted = make_table()
    drifted = drifted.append_column("tip", drifted["total_amount"]).select(
        [5, 4, 3, 2, 1, 0]
    )
    duplicate = make_valid_parquet()
    timestamp_types = {
        "pickup_ts": pa.timestamp("ns"),
        "dropoff_ts": pa.timestamp("us", "UTC"),
    }
    deliveries = {
        "drifting": [
            to_parquet_bytes(
                make_table(vendor_id=pa.int32(), passenger_count=pa.int64())
            ),
            to_parquet_bytes(
                make_table(vendor_id=pa.float64(), total_amount=pa.decimal128(12, 2))
            ),
            to_parquet_bytes(pa.concat_tables([string_table, malformed_table])),
            to_parquet_bytes(
                drifted.rename_columns([name.title() for name in drifted.column_names])
            ),
            to_parquet_bytes(make_table(**timestamp_types)),
        ],
        "late + 100% [odd]": [
            duplicate,
            duplicate,
            to_parquet_bytes(make_table()[:0]),
            make_valid_parquet(),
            make_valid_parquet(),
        ],
        "broken": [
            None,
            b"",
            make_valid_parquet()[:-20],
            to_parquet_bytes(make_table().drop_columns("total_amount")),
            corrupt_data_pages(make_valid_parquet()),
        ],
        "silent": [None] * 5,
    }
    files = [
        (f"{feed}_2023-{month:02}.parquet", get_arrival_time(feed, month), content)
        for feed, contents in deliveries.items()
        for month, content in enumerate(contents, 1)
        if content is not None
    ]
    unexpected_files = {
        "SILENT_2023-01.PARQUET": duplicate,
        "notes.txt": b"not a table",
        "empty.txt": b"",
        "magic.parquet": b"PAR1",
        "overlong.parquet": b"PAR1\xff\xff\xff\xffPAR1",
    }
    files += [
        (name, at("2023-03-01"), content) for name, content in unexpected_files.items()
    ]
    return [(feed, f"https://files.example/{len(feed)}/") for feed in deliveries], files
