"""Small telemetry tables of edge-case rows. All data, including the corruption, is synthetic."""

import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellgauge.schema import INGEST_COLUMNS, LOG_FIELDS

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "mobile_logs": pa.schema(
        {"log_id": pa.int64(), **dict.fromkeys(LOG_FIELDS, pa.string())}
    ),
    "csv_lines": pa.schema(
        {"line_id": pa.int64(), "file_id": pa.int64(), "line_text": pa.string()}
    ),
    "stream_records": pa.schema(
        {
            "seq_no": pa.int64(),
            "partition_key": pa.string(),
            "arrived_at": _UTC_TIMESTAMP,
            "payload": pa.string(),
        }
    ),
    "network_metrics": pa.schema(
        {
            "reading_id": pa.int64(),
            "measured_at": _UTC_TIMESTAMP,
            "received_at": _UTC_TIMESTAMP,
            "operator": pa.string(),
            "postal_code": pa.string(),
            "signal_strength": pa.int64(),
            "gps_precision": pa.float64(),
            "network_status": pa.string(),
        }
    ),
    "kpi_lake": pa.schema(
        {
            "file_id": pa.int64(),
            **dict.fromkeys(INGEST_COLUMNS, pa.int32()),
            "operator": pa.string(),
            "postal_code": pa.string(),
            "avg_signal": pa.float64(),
            "avg_precission": pa.float64(),
            "count_status": pa.int64(),
        }
    ),
    "lake_objects": pa.schema(
        {
            "object_key": pa.string(),
            "modified_at": _UTC_TIMESTAMP,
            "file_bytes": pa.binary(),
        }
    ),
}
STORED_TYPES = {
    "operator": pa.string(),
    "postal_code": pa.string(),
    "avg_signal_#0": pa.float64(),
    "avg_precission_#1": pa.float64(),
    "count_status_#2": pa.int64(),
    "min_signal_#3": pa.float64(),
}

OPERATORS = ["Alpha"] * 8 + ["Zéta"] * 3
OPERATORS += ["ALPHA", " Alpha ", "Ze\u0301ta", "B, C", "Ａ", "\U0001f4f6", "None"]
OPERATORS += ["", " ", None, "empty_values", "EMPTY_VALUES"]
POSTAL_CODES = ["08417"] * 8 + ["28001"] * 3
POSTAL_CODES += ["8417", "08417.0", "08417 ", "08417\n", "٠٨417", "None"]
POSTAL_CODES += ["", None, "empty_values"]
STATUSES = ["Connected"] * 3 + ["Disconnected"] * 3
STATUSES += [" DISCONNECTED ", "Disconnected\t", "", " ", None, "empty_values"]
NUMERIC_STRINGS = [
    "-70",
    "-85.5",
    " -101 ",
    "4.",
    ".5",
    "+1.5E+1",
    "-140",
    "-30",
    "0",
    "-0",
    "99",
]
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "-70 dBm",
    "4,5",
    "1d",
]
INVALID_NUMERIC_STRINGS += [
    "−70",
    "0x1p3",
    "1_0",
    ".",
    "-",
    "1e",
    "1.2.3",
    "5\n",
    "\t5",
    "٥",
]
DESCRIPTIONS = [
    "ok",
    'say "hi", twice',
    "back\\slash\\",
    "#no comment",
    " padded ",
    "σήμα",
    "[]",
]
DESCRIPTIONS += ["", None, "empty_values", 'long "text", ' * 2000]


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write telemetry tables to a directory as Parquet files and return its path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of the named table in `data_dir`."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def parquet_bytes(columns: dict[str, list], **options) -> bytes:
    """Serialize columns to Parquet bytes, using `STORED_TYPES` for known lake columns."""
    sink = io.BytesIO()
    arrays = {
        name: pa.array(values, STORED_TYPES.get(name))
        for name, values in columns.items()
    }
    pq.write_table(pa.table(arrays), sink, **options)
    return sink.getvalue()


def hour_partition_path(day: int, hour: int) -> str:
    """Return the partition path for the given day and hour in May 2025."""
    return (
        f"ingest_year=2025/ingest_month=05/ingest_day={day:02}/ingest_hour={hour:02}/"
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all six tables with their rows in random order."""
    rng = random.Random(7)
    builders = [
        _generate_logs,
        _generate_csv_lines,
        _generate_records,
        _generate_readings,
        _generate_lake_rows,
        _generate_lake_objects,
    ]
    tables = {name: build(rng) for name, build in zip(SCHEMAS, builders)}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_log_fields(rng: random.Random) -> dict[str, str | None]:
    measures = NUMERIC_STRINGS * 4 + INVALID_NUMERIC_STRINGS + [None, "empty_values"]
    labels = ["4G", "5G", "", None, "empty_values"]
    pools = [
        OPERATORS,
        POSTAL_CODES,
        measures,
        measures,
        STATUSES,
        labels,
        labels,
        DESCRIPTIONS,
    ]
    if rng.random() < 0.03:
        pools = [["", None]] * len(pools)
    return {name: rng.choice(pool) for name, pool in zip(LOG_FIELDS, pools)}


def _generate_logs(rng: random.Random) -> list[tuple]:
    rows = [tuple(_generate_log_fields(rng).values()) for _ in range(500)]
    rows += rows[:20] + [("Mute", "11111", "n/a", None, None, None, None, None)]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), len(rows) - 2)]
    return [(log_id, *row) for log_id, row in zip(ids, rows)]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(text: str | None) -> str:
        if text is None:
            return ""
        omit_quotes = text and not set(text) & set(',"\n') and rng.random() < 0.8
        return text if omit_quotes else '"' + text.replace('"', '""') + '"'

    headers = [
        LOG_FIELDS,
        LOG_FIELDS[::-1],
        ("battery", *LOG_FIELDS[:5], "Network"),
        ("signal",),
    ]
    csv_files = [[",".join(LOG_FIELDS)]]
    for header in headers:
        lines = [",".join(map(format_csv_field, header))]
        for _ in range(60):
            fields = {"battery": "80", "Network": "6G", **_generate_log_fields(rng)}
            cells = [format_csv_field(fields[name]) for name in header] + ["surplus"]
            lines.append(
                ",".join(cells[: len(header) + rng.choice([0] * 8 + [1, -1, -3])])
            )
        csv_files.append(
            lines + ["", lines[0], 'Alpha,"never closed, -70', "," * 12 + "x", "80"]
        )
    file_lines = [
        (file_id, line) for file_id, lines in enumerate(csv_files) for line in lines
    ]
    return [
        (2**40 * index, 2**50 + file_id, line)
        for index, (file_id, line) in enumerate(file_lines)
    ]


def _generate_records(rng: random.Random) -> list[tuple]:
    payloads = [json.dumps(_generate_log_fields(rng)) for _ in range(300)]
    payloads += [
        '{"operator":"Alpha","signal_strength":-77,"gps_precision":5.5,"network_status":"Roaming"}',
        '{"operator":"Alpha","signal":"n/a","signal_strength":-60,"gps_precision":5}',
        '{"operator":7,"postal_code":8417,"signal":-70.5,"status":true,"network":{"a":[1,2]}}',
        '{"Operator":"Other","oper\\u0061tor":"Escaped","a.b":1,"big":9223372036854775808}',
        '{"operator":"","status":null,"tags":[ ],"cell":{}}',
        '{"tags":[null],"mixed":1,"never":null}',
        '{"note":"[]","mixed":"1","indoor":false}',
        ' {"heartbeat": 0}\n',
        "{}",
    ]
    payloads += [
        "",
        "17",
        "null",
        '"text"',
        "ping",
        '[{"operator":"Listed"}]',
        '{"operator": "Cu',
    ]
    payloads += [
        '{"operator":"Tail"} x',
        '{"operator":"A"},{"operator":"B"}',
        "{'operator':'Q'}",
    ]
    records = [(str(rng.randint(1, 9)), payload) for payload in payloads]
    start = at("2025-05-31 23:50:00")
    return [
        (
            2**40 - 3 * index,
            key,
            start + timedelta(seconds=rng.randrange(0, 1200, 25)),
            payload,
        )
        for index, (key, payload) in enumerate(
            records + records[-40:] + records[:1] * 60
        )
    ] + [(1, "1", at("2025-06-01 04:59:59.999999"), payloads[1])]


def _generate_readings(rng: random.Random) -> list[tuple]:
    def make_reading(measured_at, operator, postal_code, signal, status) -> tuple:
        delay = rng.choice([1, 1, 1, 1, -7200, 3600, 3600.000001, 900_000])
        received_at = (measured_at or at("2025-05-15 00:00")) + timedelta(seconds=delay)
        precision = rng.choice(
            [4.5, 12.0, 15.0, 0.0, -1.0, 250.25, None, math.nan, math.inf]
        )
        return (
            measured_at,
            received_at,
            operator,
            postal_code,
            signal,
            precision,
            status,
        )

    rows = []
    days = [at(f"2025-05-{day} 00:00") for day in (12, 19, 26)]
    for _ in range(900):
        event_time = rng.choice(days) + timedelta(minutes=rng.randrange(-600, 600, 5))
        signal = rng.choice([round(rng.gauss(-85, 6))] * 12 + [-130, 0, 99, None])
        keys = rng.choice(OPERATORS), rng.choice(POSTAL_CODES)
        rows.append(
            make_reading(
                rng.choice([event_time] * 30 + [None]),
                *keys,
                signal,
                rng.choice(STATUSES),
            )
        )
    for seconds in [-1500, -900, -300, -300, 0, 10, 20, 620, 1220.000001]:
        event_time = days[1] + timedelta(seconds=seconds)
        rows.append(
            make_reading(
                event_time,
                "Night",
                "08001",
                rng.choice([-120, -115, None]),
                "Disconnected",
            )
        )
    for signal in [-110, -110, -110, -70]:
        rows.append(make_reading(days[0], "Lifted", "08002", signal, "Connected"))
    rows_with_ids = [(2**62 - 5 * index, *row) for index, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7] + rows_with_ids[-2:-1] * 200


def _generate_lake_rows(rng: random.Random) -> list[tuple]:
    def generate_batch() -> list[tuple]:
        keys = dict.fromkeys(
            (rng.choice(OPERATORS), rng.choice(POSTAL_CODES)) for _ in range(30)
        )
        invalid_values = [None, math.nan, math.inf, -math.inf, 0.0, 99.0, -999.0]
        return [
            (
                *key,
                rng.choice([round(rng.gauss(-75, 8), 1)] * 25 + invalid_values),
                rng.choice([rng.lognormvariate(2, 1)] * 25 + invalid_values),
                rng.randrange(5),
            )
            for key in keys
        ]

    batches = [generate_batch() for _ in range(20)]
    batches += [
        batches[0],
        batches[0][::-1],
        batches[1][1:],
        [("Mute", "11111", None, math.nan, 0)],
    ]
    batches += [
        [("Mute", "11111", math.nan, None, 0)],
        [(None, "", 1.0, 1.0, 1)],
        [("", None, 1.0, 1.0, 1)],
    ]
    hours = [(2024, 12, 31, 22), (2025, 1, 1, 1), (2025, 5, 31, 22), (2025, 5, 31, 23)]
    hours += [
        (2025, 2, 30, 0),
        (2025, 5, 31, 24),
        (0, 1, 1, 0),
        (2025, -1, 1, 0),
        (12345, 1, 1, 0),
    ]
    return [
        (2**45 - index, *hours[index % len(hours)], *row)
        for index, rows in enumerate(batches)
        for row in rows
    ]


def _generate_lake_objects(rng: random.Random) -> list[tuple]:
    def generate_parquet(columns: list[str], num_rows: int) -> bytes:
        numbers = [-70.5, -80.0, -91.25, 12.0, 4.5, None, math.nan, math.inf]
        pools = dict(
            zip(
                STORED_TYPES,
                [OPERATORS, POSTAL_CODES, numbers, numbers, [0, 3], numbers],
            )
        )
        return parquet_bytes(
            {name: rng.choices(pools[name], k=num_rows) for name in columns}
        )

    columns = list(STORED_TYPES)
    valid_parquet = generate_parquet(columns[:5], 40)
    early_prefix, noon_prefix, late_prefix = (
        f"processed-data/{hour_partition_path(13, hour)}" for hour in (9, 12, 15)
    )
    objects = {
        f"{early_prefix}a.parquet": valid_parquet,
        f"{early_prefix}b.parquet": valid_parquet,
        f"{noon_prefix}a.parquet": generate_parquet(columns[:5], 60),
        f"{noon_prefix}wide and 100%+.parquet": generate_parquet(columns[::-1], 30),
        f"{noon_prefix}narrow.parquet": generate_parquet(columns[:3], 10),
        f"{noon_prefix}cut.parquet": valid_parquet[:-20],
        f"{noon_prefix}empty.parquet": b"",
        f"{noon_prefix}text.parquet": b"this is not Parquet",
        f"{noon_prefix}upload.parquet.tmp": valid_parquet,
        f"{noon_prefix}LOUD.PARQUET": valid_parquet,
        f"{noon_prefix}_done": b"",
        f"{late_prefix}no-rows.parquet": generate_parquet(columns[:5], 0),
        "processed-data/stray.parquet": generate_parquet(columns[:5], 3),
        f"processed-data-old/{hour_partition_path(13, 12)}a.parquet": valid_parquet,
    }
    return [
        (
            key,
            at(
                "2025-05-13 09:30"
                if key.startswith(early_prefix)
                else "2025-05-13 12:00"
            ),
            data,
        )
        for key, data in objects.items()
    ]
