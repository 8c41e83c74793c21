"""Small input tables with many edge cases: ties, boundary values, hot keys, duplicates and malformed values.

All data here, including patient IDs and corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from scanlane.queries.dataset import INPUT_TABLES
from tests.support import START_TIME, write_table

# At this threshold, only the frequent keys in these tables count as hot keys.
HOT_KEY_ROWS = 15

PATIENTS = [
    "P1",
    "P2",
    "p1",
    "P1 ",
    "",
    "É1",
    "E\u03011",
    "𠀋",
    "\uffee",
    'a"b\\',
    "x modality=y",
]
DEVICES = ["D1", "D1", "D1", "D2", "d1", ""]
DATES = [
    *(
        "2024-01-01",
        "2024-01-02",
        "2024-01-31",
        "2024-02-01",
        "2024-02-29",
        "2023-02-29",
    ),
    *(
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-1-1",
        "2024-01-01\n",
        "",
    ),
]

# JSON-encoded values: valid ones for each field, and edge cases that can be used for any field.
VALID_FIELD_VALUES = {
    "patient_id": [json.dumps(patient) for patient in PATIENTS] + ['"P1"'] * 20,
    "modality": ['"CT"', '"CT"', '"MRI"', '"US"', '"\\u0043T"'],
    "study_date": [json.dumps(day) for day in DATES] + ['"2024-01-01"'] * 20,
    "slice_thickness": [
        "1",
        "1.0",
        '"1e0"',
        "true",
        "2.5",
        "NaN",
        '"nan"',
        "Infinity",
        '".5"',
    ],
    "device_id": [json.dumps(device) for device in DEVICES],
    "event_id": ['"hot"'] * 8
    + ['"HOT"', '"hot "', "7", '"7"', '"0"', '"a"', '"b"', '"c"', "null"],
}
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "-0.0",
        "-3",
        "123456789012345678901234567890",
    ),
    *(
        '""',
        '" "',
        '"null"',
        '"true"',
        '"ct"',
        '" Us "',
        '"mrı"',
        '"1.5d"',
        '" 1"',
        '"-INF"',
    ),
    *(
        "[]",
        "[ ]",
        "[0]",
        "{}",
        '{"modality":"CT"}',
        '"}"',
        '"\\\\"',
        '"\\""',
        "+INF",
        "01",
        "nan",
    ),
]


def generate_json_record(rng: random.Random) -> str:
    """Generate a JSON record that is usually valid but may have edge-case values, unexpected keys or bad syntax."""
    fields = []
    for key, valid_values in VALID_FIELD_VALUES.items():
        for _ in range(rng.choices([0, 1, 2], [6, 92, 2])[0]):
            fields.append(
                (
                    key,
                    rng.choice(
                        valid_values if rng.random() < 0.93 else EDGE_CASE_VALUES
                    ),
                )
            )
    if rng.random() < 0.2:
        fields.append(
            (
                rng.choice(["end", "corrupt", "", "Modality", " modality"]),
                rng.choice(EDGE_CASE_VALUES),
            )
        )
    rng.shuffle(fields)
    space = rng.choice(["", " ", "\n\t"])
    text = (
        "{"
        + ",".join(f'{space}"{key}"{space}:{space}{value}' for key, value in fields)
        + "}"
    )
    if rng.random() < 0.9:
        return space + text + space
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [
            truncated,
            text + "x",
            text + text,
            text + "}",
            f"[{text}]",
            text[:-1] + ",}",
            "",
            "{}",
        ]
    )


def _generate_timestamp(rng: random.Random, days: int) -> datetime:
    """Generate timestamps clustered on whole hours, so that ties and gaps exactly at a threshold are common."""
    jitter = rng.choice(
        [0, 0, 0, 1, -1, 600_000_000, 1_800_000_000, rng.randrange(3_600_000_000)]
    )
    return START_TIME + timedelta(hours=rng.randrange(24 * days), microseconds=jitter)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    ids = rng.sample(range(-50, 2000), 600)
    return [
        (n, _generate_timestamp(rng, 9), generate_json_record(rng) if n % 50 else None)
        for n in ids
    ]


def _generate_messages(rng: random.Random, request_history: list[tuple]) -> list[tuple]:
    messages = [
        (None, _generate_timestamp(rng, 9), generate_json_record(rng).encode())
        for _ in range(500)
    ]
    messages += [
        (None, START_TIME, b"\xff{}"),
        (5000, START_TIME, b'{"patient_id":"\xc3","modality":"CT"}'),
    ]
    for request_id, received_at, text in request_history:
        try:
            text = json.dumps(
                {key: json.loads(text)[key] for key in list(VALID_FIELD_VALUES)[:5]}
            )
        except (KeyError, TypeError, ValueError):
            text = text or ""
        for _ in range(rng.choices([0, 1, 2], [3, 6, 1])[0]):
            data = text if rng.random() < 0.9 else generate_json_record(rng)
            messages.append((request_id, received_at, data.encode()))
    return [
        (f"M{n}", *message)
        for n, message in zip(rng.sample(range(5000), len(messages)), messages)
    ]


def _generate_deliveries(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    delays_seconds = [0, 0, 1, -600, -600.000001, 600, 600.000001, 3600, 86_400, 90_000]
    rows = []
    for message_id, _, timestamp, data in [
        *messages,
        ("unknown", None, START_TIME, b"{}"),
    ]:
        for attempt in range(1, 1 + rng.choices([0, 1, 2, 7], [2, 12, 3, 1])[0]):
            timestamp += timedelta(seconds=rng.choice(delays_seconds))
            if rng.random() < 0.03:
                data = generate_json_record(rng).encode()
            if rng.random() < 0.93:
                rows.append((message_id, attempt, timestamp, data))
    return rows


def _generate_ledger(rng: random.Random) -> list[tuple]:
    entries = {
        (rng.choice(["hot", "7", "a", "b", "gone"]), _generate_timestamp(rng, 14))
        for _ in range(25)
    }
    entries |= {
        (f"E{rng.randrange(900)}", _generate_timestamp(rng, 70)) for _ in range(300)
    }
    ttls_seconds = [86_400, 86_400, 3_600, 0, -60, 5 * 86_400]
    return [
        (*entry, entry[1] + timedelta(seconds=rng.choice(ttls_seconds)))
        for entry in sorted(entries)
    ]


def _generate_records(rng: random.Random) -> list[tuple]:
    thicknesses = [1.0] * 8 + [2.0, 2.0, 8.0, 8.5, 0.125, 0.1, 0.0, -0.0, -1.0, None]
    thicknesses += [float("nan"), float("inf"), float("-inf")]
    keys = sorted(
        {(f"E{rng.randrange(900)}", _generate_timestamp(rng, 70)) for _ in range(900)}
    )
    keys += [(f"burst{n}", START_TIME + timedelta(days=50)) for n in range(60)]
    return [
        (
            *key,
            (
                rng.choice([*PATIENTS, None])
                if rng.random() < 0.3
                else f"Q{rng.randrange(500)}"
            ),
            rng.choice(["CT"] * 6 + ["MRI", "MRI", "US", "US", "ct", None]),
            rng.choice(
                [*DATES, None, str(key[1].date()), str(key[1].date() - timedelta(7))]
            ),
            rng.choice(thicknesses),
            (
                rng.choice([*DEVICES, None])
                if rng.random() < 0.95
                else f"rare{rng.randrange(3)}"
            ),
        )
        for key in keys
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        event_id = f"E{rng.randrange(900)}"
        patient_id = rng.choice(PATIENTS)
        timestamp = (
            f"{_generate_timestamp(rng, 20) + timedelta(days=10):%Y-%m-%d %H:%M:%S,%f}"[
                :23
            ]
        )
        if rng.random() < 0.05:
            timestamp = rng.choice(
                ["2024-02-30 00:00:00,000", "2024-01-15 24:00:00,000", timestamp[:19]]
            )
        entry = rng.choice(
            [
                f"INFO processing_event event_id={event_id} patient_id={patient_id} modality=CT"
            ]
            * 6
            + [
                "INFO processing_event event_id= patient_id= patient_id=\r modality= modality=None",
                f"INFO received_event patient_id={patient_id} modality=",
                f"INFO published_event patient_id={patient_id} message_id=1 ",
                f"WARNING duplicate_event_skipped event_id={event_id}",
                "ERROR failed_to_process error='modality'",
                "ERROR failed_to_publish_event error=a=b c",
                rng.choice(
                    [
                        "INFO worker_started",
                        "INFO worker_started ",
                        "DEBUG worker_started",
                    ]
                ),
            ]
        )
        full_line = f"{timestamp} {entry}"
        traceback_line = rng.choice(
            ["Traceback:", "  in step", "KeyError: 'x': y", "Stopped", "", " ", ":"]
        )
        return rng.choices(
            [full_line, full_line[: rng.randrange(len(full_line))], traceback_line],
            [6, 1, 3],
        )[0]

    line_counts = {"long.log": 1500, "short.log": 40}
    return [
        (name, n, generate_line())
        for name, count in line_counts.items()
        for n in rng.sample(range(1, 40_000), count)
    ]


def _generate_thickness_model(rng: random.Random) -> list[tuple]:
    centres = [1.0, 1.0, 2.5, None, float("nan")]
    spreads = [0.5, 0.5, 2.0, 0.0, None]
    keys = [
        (device, modality)
        for device in ("D2", "d1", "")
        for modality in ("CT", "MRI", "US")
    ]
    return [
        ("D1", "CT", 1.5, 0.25),
        *((*key, rng.choice(centres), rng.choice(spreads)) for key in keys),
    ]


def write_input_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to `output_dir` as Parquet."""
    rng = random.Random(seed)
    request_history = _generate_requests(rng)
    messages = _generate_messages(rng, request_history)
    tables = {
        "requests": _generate_requests(rng),
        "request_history": request_history,
        "messages": _add_duplicates(rng, messages),
        "deliveries": _add_duplicates(rng, _generate_deliveries(rng, messages)),
        "ledger": _add_duplicates(rng, _generate_ledger(rng)),
        "imaging_records": _add_duplicates(rng, _generate_records(rng)),
        "log_lines": _add_duplicates(rng, _generate_log_lines(rng)),
        "thickness_model": _add_duplicates(rng, _generate_thickness_model(rng)),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", INPUT_TABLES[name], rows)
