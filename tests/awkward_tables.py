"""Small edge-case tables covering ties, boundary values, nulls and malformed input.

All data here is synthetic, including the corrupted text and bytes.
"""

import base64
import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import timestamp_at

pick = random.Random(7).choice

EVENT_TYPES = ["view", "click", "purchase"] * 2 + [
    "click",
    "cart",
    "Click",
    " view",
    "a/b=c",
    "",
    "7",
    "é🙂",
]
ABSENT = object()
MALFORMED_LINES = [
    "",
    "  ",
    "{}",
    " { } ",
    "[1]",
    '"text"',
    "5",
    "true",
    "null",
    '{"event_type":',
    "{'event_type':'view'}",
    '{"event_type":"view","timestamp":"2024-01-01"}{"event_id":2}',
    "{},{}",
    "{}}",
    "[]]",
    "404 not found",
    "plain words",
    '["event_type","timestamp"]',
    '{"type":7,"timestamp":5}',
    '{"Event_Type":"view","type":null,"ts":"2024-01-01"}',
    '{"Event_Type":"cart","ts":null,"a/b":{"~":[[],{},[null,{"":1.5}]]},"ab.c":{},"big":18446744073709551615}',
]
VALID_TIMESTAMPS = [
    "2024-01-01",
    "2024-01-01 00:30:00",
    "2024-01-01T01:00:00.000001Z",
    "2024-01-01T01:30:00.000001",
    "2024-01-01T00:45:00Z",
    "2023-12-31T23:30:00-05:00",
    "2024-01-01T03:00:00.5+05:30",
    "1969-12-31T23:59:59.999999Z",
]
INVALID_TIMESTAMPS = [
    ABSENT,
    None,
    "",
    "junk",
    "2024-02-30",
    "2024-01-01T24:00:00",
    "2024-01-01T00:00",
    "2024-01-01\n",
    "2024-1-1",
    "2024-01-01T00:00:00.1234567",
    1704067200123,
    "1704067200123",
    -1,
    0,
    253402300800000,
    1704067200123.5,
    True,
]


def _pick_weighted(common_values: list, edge_cases: list):
    return pick(pick([common_values] * 7 + [edge_cases]))


def _make_event_json() -> str:
    fields = {
        "event_id": _pick_weighted(
            list(range(120)),
            [ABSENT, None, "17", "x", True, 1.5, 2**63, -(2**63), " 1"],
        ),
        "event_type": _pick_weighted(EVENT_TYPES, [ABSENT, None, 7, False]),
        "timestamp": _pick_weighted(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        "value": _pick_weighted(
            [0, 1.5, -2.25, 3, None, ABSENT],
            ["4.5", "1e2", "NaN", "1d", "", True, False, 10**10, [1]],
        ),
        "user": _pick_weighted(
            [{"id": 1}, {"id": 2}, {"id": "3"}],
            [ABSENT, None, {}, {"id": None}, {"id": "guest"}, "name"],
        ),
        "device": pick([ABSENT, {"id": 1, "screen": {"w": 1}}]),
        "campaign": pick([ABSENT, None, "", "a ", "A", 'quote " and\nbreak', 12]),
        "value_squared": _pick_weighted([ABSENT], [7, "7", None]),
        "processed_at": _pick_weighted([ABSENT], ["earlier", None]),
    }
    present_fields = {
        name: value for name, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, ensure_ascii=pick([True, False]))


def _make_kinesis_record(content: bytes) -> dict:
    return {
        "kinesis": {"partition_key": "k", "data": base64.b64encode(content).decode()}
    }


def _make_pushed_batches() -> list[dict]:
    multiline_json = (
        '{\r\n "event_type": "view",\n "timestamp": "2024-01-01", "note": "a\\nb"\r\n}'
    )
    undecodable = [
        None,
        {"kinesis": None},
        {"kinesis": {}},
        {"kinesis": {"data": "@@@@"}},
    ]
    edge_payloads = [
        b"\xff\xfe",
        b'{"a":"\xe9"}',
        *(text.encode() for text in [*MALFORMED_LINES, multiline_json, multiline_json]),
    ]
    record_batches = [
        None,
        [],
        undecodable,
        list(map(_make_kinesis_record, edge_payloads)),
    ]
    record_batches += [
        [_make_kinesis_record(_make_event_json().encode()) for _ in range(20)]
        for _ in range(10)
    ]
    return [
        {
            "batch_id": n,
            "received_at": timestamp_at(20 * n * pick([1, 1, 2])),
            "records": records,
        }
        for n, records in enumerate(record_batches)
    ]


def _make_raw_lines() -> list[dict]:
    lines = [None, *MALFORMED_LINES, *(_make_event_json() for _ in range(400))]
    return [
        {
            "line_id": n,
            "object_key": f"_in/{n % 5}.json",
            "landed_at": timestamp_at(days=29 + n % 5 // 2),
            "line": line,
        }
        for n, line in enumerate(lines + lines[-20:])
    ]


def _make_nested_events() -> list[dict]:
    return [{}, {}] + [
        {
            "event_id": pick([None, 1, 2]),
            "event_type": pick([None, "", "view", "a/b=c"]),
            "timestamp": pick([None, "", "junk", *VALID_TIMESTAMPS]),
            "value": pick([None, math.nan, 1.5]),
            "user": pick([None, {}, {"id": 1}]),
            "device": pick(
                [None, {"id": 2, "os": "x", "screen": {"w": 1}}, {"os": ""}]
            ),
            "props": pick([None, {"k": 1, "page": "/"}]),
            "basket": pick([None, [], [None, {"sku": "s", "qty": 1}]]),
        }
        for _ in range(60)
    ]


def _make_lake_events() -> list[dict]:
    dates = [
        (2023, 12, 27),
        (2023, 12, 28),
        (2024, 1, 3),
        (2024, 1, 4),
        (2023, 13, 1),
        (2024, 1, None),
        (None,) * 3,
    ]

    def make_event() -> dict:
        run_index = pick(range(6))
        boundary_ts = timestamp_at(
            30 * pick(range(12)),
            days=pick([0, 0, 7, 13, 21]),
            microseconds=pick([0, 0, 1]),
        )
        return {
            "event_id": _pick_weighted(list(range(60, 400)), [None, 61]),
            "timestamp": _pick_weighted(
                [boundary_ts], [None, datetime(1969, 12, 31, 23, 45, tzinfo=UTC)]
            ),
            "user_id": _pick_weighted([1] * 12 + list(range(30)), [None, -1]),
            "device_id": _pick_weighted([None] * 40 + list(range(900)), [1, None]),
            "value": _pick_weighted(
                [0.0, -0.0, 1.5, 3.0, -2.25, 1e9], [None, math.nan, math.inf, -math.inf]
            ),
            "campaign": pick([None, "", "a", "A", "a ", "\uff21", "🙂"]),
            "processing_id": f"run {run_index}",
            "processed_at": timestamp_at(days=run_index // 2 * 5),
            "event_type": _pick_weighted(EVENT_TYPES, [None, "view"]),
            **dict(zip(("year", "month", "day"), pick(dates))),
        }

    events = [make_event() for _ in range(700)]
    retried = [
        row | {"processing_id": "retry", "processed_at": timestamp_at(days=30)}
        for row in events[:30]
    ]
    return events + events[:10] * 6 + retried


def _make_array_files() -> list[dict]:
    bodies = [
        None,
        "",
        "[]",
        " [\n] ",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}, []]",
        '[{"a":',
        '"[]"',
        "null",
        "[{}, {}]",
        "[][]",
        "[{}],[{}]",
        "[{}, {}",
        "[{'a': 1}]",
        '[{"event_id": "1", "enriched": null, "x": {"y": [null]}},\n {"event_id": 1.5, "enriched": "no", "z": null}]',
        '[{"event_id": 9223372036854775808}, {"event_id": -9223372036854775807, "Enriched": false, "é": "🙂\\n"}]',
    ]
    names = ["a.json", "_b", ".c.json", "d e:f%20.json.gz"]
    return [
        {"file_id": n, "object_key": f"in/{n}/{names[n % 4]}", "body": body}
        for n, body in enumerate(bodies)
    ]


def _make_publish_requests() -> list[dict]:
    def make_sized_record(size_bytes: int, event_type: str) -> dict:
        record = {
            "event_id": 1,
            "event_type": event_type,
            "value": 1.5,
            "enriched": None,
            "note": 'é🙂"\n',
        }
        base_bytes = len(
            json.dumps(record, separators=(",", ":"), ensure_ascii=False).encode()
        )
        return record | {"note": record["note"] + "x" * (size_bytes - base_bytes)}

    event_types = [None, " ", *EVENT_TYPES]
    small_records = [
        {"event_type": name, "value": pick([None, 0.1, math.nan]), "enriched": False}
        for name in event_types
    ]
    record_batches = [
        None,
        [],
        [None],
        [{}, {}],
        small_records,
        [
            make_sized_record(32768, "view"),
            make_sized_record(32769, "view"),
            make_sized_record(40000, ""),
        ],
    ]
    return [
        {"request_id": n, "records": records}
        for n, records in enumerate(record_batches)
    ]


def _make_stream_messages() -> list[dict]:
    payloads = [
        b"\xff",
        b'{\n"value": 2\r\n}\n',
        *(text.encode() for text in MALFORMED_LINES),
    ]
    payloads += [_make_event_json().encode() for _ in range(90)]
    return [
        {
            "sequence_no": n // 3 * 10,
            "shard": n % 3,
            "partition_key": pick(["a", "a", "a", "A", "", "default", None]),
            "arrived_at": timestamp_at(
                30 * pick(range(9)), hours=22, microseconds=pick([0, 0, 1])
            ),
            "payload": pick(payloads),
        }
        for n in range(700)
    ]


def _make_csv_files() -> list[dict]:
    column_values = {
        " Event ID": [
            "+4",
            "",
            "NA",
            "pending",
            "1.0",
            "9223372036854775808",
            *map(str, range(30)),
        ],
        "User ID ": ["1", "0", "null", "guest"],
        "DATE": [
            "2024-01-31",
            "2024-01-31T23:30:00-05:00",
            "2024-02-30",
            "junk",
            "#N/A N/A",
            "",
        ],
        "quantity": ["1", "-2", "", "two", '"3"'],
        "Price": ["1.5", ".5", "1e2", "-0.0", "nan", '"1,5"', "1d"],
        "Note": [
            "",
            "None",
            " a",
            '"a,b"',
            '"say ""hi"""',
            '"two\r\nlines\n\n"',
            "back\\slash",
            '""',
            "é🙂",
        ],
        "Promo  Code": ["", "X"],
    }

    def make_csv(header: list[str], newline: str) -> str:
        rows = [
            ",".join(
                pick(column_values[name])
                for name in header[: _pick_weighted([7], [1, 3])]
            )
            for _ in range(25)
        ]
        return newline.join([",".join(header), *rows, "", *rows[:5]]) + pick(
            ["", newline]
        )

    columns = list(column_values)
    bodies = [
        None,
        "",
        "Event ID,Price\n",
        "price,NOTE\n,\nNA,\n",
        make_csv(columns, "\n"),
        make_csv(columns[::-1], "\r\n"),
    ]
    bodies += [
        make_csv(columns[:4], "\n"),
        make_csv(columns[1:], "\n"),
        make_csv(columns[:1], "\n"),
        make_csv(columns[:6], "\r\n"),
    ]
    keys = [
        "a.csv",
        "b",
        "c.v2/d",
        "e.f.CSV",
        "g h:i.csv",
        "_j/.k",
        "same.csv",
        "same.txt",
        "l%20m.csv",
        "n.",
    ]
    return [
        {
            "file_id": n,
            "object_key": f"up/{key}",
            "uploaded_at": timestamp_at(-n // 2),
            "body": text,
        }
        for n, (key, text) in enumerate(zip(keys, bodies, strict=True))
    ]


def _make_record() -> dict:
    priced_records = [
        {"user_id": 1, "price": math.nan},
        {"user_id": 1, "price": 0.0, "note": ""},
    ]
    return pick([{}, *priced_records, {"note": "a", "quantity": 2}])


def _make_record_puts() -> list[dict]:
    keys = [None, *[2] * 20, *range(25)]
    puts = [
        {
            "put_seq": 3 * n - 50,
            "put_at": timestamp_at(pick(range(99))),
            "event_id": pick(keys),
            **_make_record(),
        }
        for n in range(300)
    ]
    return (puts + puts[::7])[::-1]


ROWS_BY_TABLE = {
    "pushed_batches": _make_pushed_batches(),
    "raw_lines": _make_raw_lines(),
    "nested_events": _make_nested_events(),
    "lake_events": _make_lake_events(),
    "array_files": _make_array_files(),
    "publish_requests": _make_publish_requests(),
    "stream_messages": _make_stream_messages(),
    "csv_files": _make_csv_files(),
    "stored_records": [
        {
            "event_id": key,
            "processed_at": pick([None, timestamp_at()]),
            **_make_record(),
        }
        for key in range(0, 60, 2)
    ],
    "record_puts": _make_record_puts(),
    "events": [
        {
            "event_id": pick([None, 1]),
            "ts": pick(
                [
                    None,
                    datetime(2024, 3, 10, 2, 30),
                    datetime(2024, 1, 31, 23, 59, 59, 999999),
                ]
            ),
            "event_type": pick([None, "", "view"]),
            "value": pick([None, math.nan, 2.5]),
        }
        for _ in range(40)
    ],
}


def write(reference_dir: Path, folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write `tables` to `folder` as Parquet, using the schemas of the matching tables in `reference_dir`."""
    for name, rows in tables.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
