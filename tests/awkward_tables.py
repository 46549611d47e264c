"""Small edge-case tables. All data, including the malformed lines, is synthetic.

Batch numbers have gaps and start below zero, one batch has no valid records, record IDs are not in
arrival order, one order and one customer are hot keys, and timestamps span a daylight saving gap.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallybrook.sources.tables import TABLES, table_path

BATCHES = (-2, 3, 10, 11)
INVALID_RECORDS_BATCH = 7
START_TIME = datetime(2025, 3, 7)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

COMMON_STATUSES = [
    "PENDING_PAYMENT",
    "PENDING_PAYMENT",
    "PROCESSING",
    "COMPLETE",
    "CLOSED",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "complete",
    "COMPLETE ",
    "TERMINÉ",
    "TERMINE\u0301",
    'a,"b"/c',
    "null",
]
STATUSES = COMMON_STATUSES * 6 + EDGE_CASE_STATUSES

_ORDER_TEMPLATE = (
    '{"order_id": %s, "order_date": %s, "order_customer_id": %s, "order_status": %s}'
)
_VALID_LINE = _ORDER_TEMPLATE % (1, '"2025-03-04 00:00:00.0"', 2, '"COMPLETE"')
EDGE_CASE_JSON_LINES = [
    "",
    " \t ",
    "\u00a0",
    "{}",
    "null",
    "17",
    '"text"',
    "not json",
    _VALID_LINE[:-1],
    _VALID_LINE[:-5],
    f"  {_VALID_LINE}\t",
    _ORDER_TEMPLATE % ('"1"', '"2025-03-04"', 2, '"COMPLETE"'),
    (_ORDER_TEMPLATE % ('"x"', '"2025-03-04"', 2, '"COMPLETE"'))[:-1],
    _ORDER_TEMPLATE % (1.0, '"2025-03-04T23:59:59"', "true", '"COMPLETE"'),
    _ORDER_TEMPLATE % (2**63 - 1, '"2024-02-29 12:00"', -(2**63), r'"C\u004fMPLETE"'),
    _ORDER_TEMPLATE % (2**63, '"2025-02-29"', '{"id": [3]}', '"COMPLETE"'),
    _ORDER_TEMPLATE % (3, '"123"', '""', '"COMPLETE"'),
    _ORDER_TEMPLATE % (3, 20250304, 4, '""'),
    _ORDER_TEMPLATE % (3, '""', 4, "null"),
    _ORDER_TEMPLATE % (3, '"2025-03-05"', 4, "null"),
    _ORDER_TEMPLATE % (3, '"1500-03-05"', 4, '"COMPLETE"'),
    _ORDER_TEMPLATE % (3, '"2025-03-05"', 4, r'"BAD\qESCAPE"'),
    '{"order_id": "07", "order_date": "29/02/2024", "order_customer_id": 1, "orderStatus": "x"}',
    '{"order_id": 7, "order_date": "29/02/2025", "order_customer_id": 1, "order_status": "x"}',
    _ORDER_TEMPLATE
    % ('" 7"', '"2025-03-04"', f'"{2**63}"', '"x", "channel": " Web", "gift": false'),
    _ORDER_TEMPLATE % (7, '"2025-03-04"', '"8"', 'null, "orderStatus": "", "tags": []'),
    '{"old": {"order_status": "COMPLETE", "a": 1, "a": 2}, "ORDER_ID": 5, "tags": [1, "x"]}',
    r'{"note": 1, "n\u006fte": "last", "": false, "big": 1e300, "a.b": null}',
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "red  fox ",
    " Red\tfox red,",
    "café cafe\u0301 CAFÉ",
    "no\u00a0break well-known 42nd ½",
    "ΟΔΟΣ İstanbul STRAẞE",
    "\U0001f600 \uff5e fox\U0001f600fox",
    "line\nbreak and\rreturn\r\nend\r",
    "long " + "x" * 3000,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table's rows, given in ``TABLES`` column order, and return the directory path."""
    for name, rows in tables.items():
        columns = TABLES[name].columns
        schema = pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, **dict.fromkeys(TABLES, []))


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    lines = _generate_order_lines(rng)
    return write_tables(
        folder,
        order_records=_generate_order_records(rng),
        order_snapshot=[
            (
                order_id,
                _random_date(rng),
                rng.choice([1, 2, None]),
                _random_status(rng),
                _random_timestamp(rng, 1),
            )
            for order_id in range(1, 140, 3)
        ],
        order_json=lines,
        order_files=_generate_order_files(rng, lines),
        text_lines=_generate_text_lines(rng),
        documents=list(
            enumerate([*EDGE_CASE_TEXTS, "\n", "one\n\ntwo \r\n", "one\n\ntwo \r\n"])
        ),
        orders=[
            (rng.choice([1, 1, 2, 3, 9, None]), _random_status(rng)) for _ in range(60)
        ],
        customer=[(1, "RETAIL"), (2, "retail"), (3, None), (4, "UNUSED")],
    )


def _random_status(rng: random.Random) -> str | None:
    return rng.choice(STATUSES)


def _random_date(rng: random.Random) -> date | None:
    return rng.choice([None, *(date(2025, 3, day) for day in (1, 2, 3, 7, 8, 9, 20))])


def _random_timestamp(rng: random.Random, batch_index: int) -> datetime | None:
    """Return a timestamp on or near a half hour, so ties and exact boundaries are common."""
    if rng.random() < 0.08:
        return rng.choice(
            [None, None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 30)]
        )
    half_hours = 96 * (batch_index + 1) - rng.choice(
        [rng.randrange(104), rng.randrange(200)]
    )
    jitter_us = rng.choice([0, 0, 0, 1, -1, 999])
    return START_TIME + timedelta(minutes=30 * half_hours, microseconds=jitter_us)


def _generate_order_records(rng: random.Random) -> list[tuple]:
    rows = [(INVALID_RECORDS_BATCH, START_TIME, None, None, None, None, None)] * 2
    for batch_index, batch_no in enumerate(BATCHES):
        for _ in range(150):
            order_id = rng.choice(
                [1, 1, None, *rng.sample(range(30 * batch_index + 30), 5)]
            )
            customer_id = rng.choice([1, 1, None, *rng.sample(range(25), 4)])
            payload = (
                order_id,
                _random_date(rng),
                customer_id,
                _random_status(rng),
                _random_timestamp(rng, batch_index),
            )
            duplicate_payload = rng.choice(rows)[2:]
            arrival_time = START_TIME + timedelta(
                days=4 * batch_index, minutes=rng.randrange(4 * 1440)
            )
            rows.append(
                (
                    batch_no,
                    arrival_time,
                    *(duplicate_payload if rng.random() < 0.15 else payload),
                )
            )
    # Events exactly on a deadline, a match limit and the second batch's watermarks, plus a spike.
    first_batch, last_batch = BATCHES[0], BATCHES[-1]
    for batch_no, order_id, status, hours in [
        (first_batch, 501, "PENDING_PAYMENT", 0),
        (last_batch, 501, "PROCESSING", 24),
        (last_batch, 502, "PENDING_PAYMENT", -24),
        (first_batch, 502, "COMPLETE", 48),
        (BATCHES[1], 503, "CLOSED", 24),
        (BATCHES[1], 503, "CLOSED", 46),
        (BATCHES[1], 503, "CLOSED", 47),
        *[(last_batch, 504, "CLOSED", 24 * day + 5) for day in (2, 3, 4, *[7] * 40)],
    ]:
        rows.append(
            (
                batch_no,
                START_TIME,
                order_id,
                None,
                30,
                status,
                START_TIME + timedelta(hours=hours),
            )
        )
    record_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return [(record_id, *row) for record_id, row in zip(record_ids, rows, strict=True)]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    def make_order_json() -> str:
        order_date = _random_date(rng)
        fields = {
            "order_status": _random_status(rng),
            "order_id": rng.randrange(12),
            "order_date": order_date and f"{order_date} 00:00:00.0",
            "order_customer_id": rng.randrange(3),
        }
        return json.dumps(fields)

    file_contents = [
        [make_order_json() for _ in range(rng.randrange(3, 30))] for _ in range(12)
    ]
    file_contents += [
        EDGE_CASE_JSON_LINES,
        EDGE_CASE_JSON_LINES,
        file_contents[0],
        file_contents[0],
        file_contents[0][::-1],
    ]
    file_contents += [file_contents[1][:-1], ["ab", "c"], ["a", "bc"]]
    rows = [(90, 1, INVALID_RECORDS_BATCH, ""), (91, 5, INVALID_RECORDS_BATCH, "")]
    for file_id, lines in enumerate(file_contents):
        batch_no = rng.choice(BATCHES)
        line_numbers = sorted(rng.sample(range(1, 10**12), len(lines)))
        for line_no, value in zip(line_numbers, lines, strict=True):
            is_late = rng.random() < 0.1
            rows.append((file_id, line_no, BATCHES[-1] if is_late else batch_no, value))
    rng.shuffle(rows)
    return rows


def _generate_order_files(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    file_sizes = defaultdict(int, {100: 0, 101: 40, 2: 1})
    for file_id, _, _, value in lines:
        file_sizes[file_id] += len(value.encode()) + 1
    del file_sizes[3]
    return [
        (
            file_id,
            f"orders {file_id}.json",
            START_TIME + timedelta(minutes=rng.randrange(4)),
            size,
        )
        for file_id, size in file_sizes.items()
    ]


def _generate_text_lines(rng: random.Random) -> list[tuple]:
    vocabulary = ["the"] * 20 + [f"w{i}" for i in range(60)]
    rows = [(1, INVALID_RECORDS_BATCH, None, None)]
    for batch_index, batch_no in enumerate(BATCHES):
        texts = [" ".join(rng.choices(vocabulary, k=6)) for _ in range(25)]
        for text in [
            *texts,
            *EDGE_CASE_TEXTS[batch_index:],
            f"flare{batch_index} " * 5,
        ]:
            rows.append(
                (rng.randrange(3), batch_no, _random_timestamp(rng, batch_index), text)
            )
        for sender, _, sent_at, text in rng.sample(rows, 8):
            rows.append((sender, batch_no, sent_at, text))
    return rows
