"""Small synthetic test tables made up mostly of edge cases.

They contain many nulls, duplicates and ties, names that collide or sort differently in UTF-16, and
one hot key that accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import data_dir

TABLES = ("raw_damage", "raw_volume", "raw_ccr", "export_files", "refresh_requests")

DAYS = [
    date(2024, 1, 10),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 2),
]
DAYS += [date(2024, 2, 8) + timedelta(days) for days in range(9)]
BAD_DATES = [
    None,
    "",
    "NaN",
    "2024-2-9",
    "2024-02-30",
    "2024/02/09",
    "2024-02-09 ",
    "2024-02-09\n",
    "0000-01-01",
]
BAD_DATES += [
    "2024-02-9 ",
    "２０２４-02-09",
    "2024-02-09 00:00:00",
    "+2024-02-9",
    "45321",
]
CENTERS = [
    "A",
    "A",
    "A",
    "B",
    "B",
    "C",
    "A-B",
    "B-C",
    "a ",
    "\N{IDEOGRAPHIC SPACE}A",
    "",
    None,
    "NaN",
    "ｚ",
    "𠮷",
]
PROVINCES = ["East"] * 6 + ["West", "West", "", "其他", None, "a/b.c"]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " padded ",
    'say "x", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "back\\",
    "NULL",
    "\t📦",
    "#",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        "raw_damage": _with_duplicates(
            rng, [_random_damage_row(rng) for _ in range(2500)]
        ),
        "raw_volume": _with_duplicates(
            rng, [_random_volume_row(rng) for _ in range(1500)]
        ),
        "raw_ccr": _with_duplicates(rng, [_random_ticket_row(rng) for _ in range(300)]),
        "refresh_requests": [
            _random_refresh_request(rng, request_id) for request_id in range(25)
        ],
    }
    return _write_tables(output_dir, rows_by_table)


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, {})


def _write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    hot_key = {
        "biz_date": "2024-02-10",
        "province": "East",
        "center": "A",
        "reporting_center": "B",
        "dest_center": "B",
    }
    hot_row = {name: hot_key.get(name, value) for name, value in rows[0].items()}
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _moment(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, time.min) + timedelta(
        minutes=30 * rng.randrange(-3, 6), microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_common_fields(rng: random.Random, day: date) -> dict:
    center = rng.choice(CENTERS)
    return {
        "biz_date": rng.choice(BAD_DATES) if rng.random() < 0.08 else day.isoformat(),
        "province": rng.choice(PROVINCES),
        "center_code": rng.choice([f"00{CENTERS.index(center) // 3}"] * 6 + ["", None]),
        "center": center,
        "loaded_at": _moment(
            rng, day + timedelta(rng.choice([1, 1, 1, 1, 0, -1, 2, 3, 24]))
        ),
    }


def _random_damage_row(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    return {
        **_random_common_fields(rng, day),
        "reporting_center": rng.choice(CENTERS),
        "severity": rng.choice(
            ["轻微破损", "一般破损", "严重破损", "严重破损 ", "NaN", "nan", "", None]
        ),
        "bagged": rng.choice(["是", "否", "否", "否 ", "NaN", None]),
        "product_type": rng.choice(
            ["标准件", "生鲜件", "易碎件", "大件", "NaN", "缺失信息", None]
        ),
        "repacked": rng.choice(["是", "否", "NaN", None]),
        "waybill_no": rng.choice([None, 2**62, *[rng.randrange(400)] * 6]),
        "reported_at": rng.choice(
            [None, datetime(2000, 1, 1), *[_moment(rng, day)] * 12]
        ),
        "weight_kg": rng.choice(
            [None, float("nan"), float("inf"), 0.0, -0.0, -1.0, 1e-7, 0.1, 2.5, 1e21]
        ),
        "remark": rng.choice(EDGE_CASE_STRINGS),
    }


def _random_volume_row(rng: random.Random) -> dict:
    volumes = [
        None,
        0,
        -160,
        1,
        160,
        256,
        256,
        3200,
        3200,
        6400,
        9_999_999,
        30_000_000,
        5_000_000_000,
    ]
    return {
        **_random_common_fields(rng, rng.choice(DAYS)),
        "dest_center": rng.choice(CENTERS),
        "unloaded": rng.choice(volumes),
    }


def _random_ticket_row(rng: random.Random) -> dict:
    return {
        "ticket_id": rng.choice([None, rng.randrange(200), rng.randrange(200)]),
        "waybill_no": rng.choice([None, 2**62, *[rng.randrange(500)] * 4]),
        "opened_at": rng.choice([None, *[_moment(rng, rng.choice(DAYS))] * 8]),
        "channel": rng.choice([*EDGE_CASE_STRINGS, "NaN"]),
        "claim_amount": rng.choice(
            [None, Decimal("0.01"), Decimal("-3.10"), Decimal("9999999999.99")]
        ),
        "reply_hours": rng.choice([None, float("nan"), 0.1]),
        "upheld": rng.choice([None, True, False]),
        "urgency": rng.choice([None, -128, 5]),
        "rating": rng.choice([None, float("nan"), 3.1]),
        "payment_ref": rng.choice([None, 2**53 + 1, 2**63 - 1]),
        "due_date": rng.choice([None, *DAYS]),
        "closed_at": rng.choice([None, _moment(rng, rng.choice(DAYS))]),
        "photo_digest": rng.choice([None, b"", b"\x00\xff"]),
        "narrative": (
            rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.99 else "长" * 40_000
        ),
        "tags": rng.choice([None, [], [None], rng.sample(EDGE_CASE_STRINGS, 3)]),
        "parcel": rng.choice(
            [None, {}, {"length_cm": 3, "packing": "木架", "insured": True}]
        ),
        "attrs": rng.choice(
            [None, [], [("z", None), ("来源", rng.choice(EDGE_CASE_STRINGS))]]
        ),
        "follow_ups": rng.choice([None, [], [None, {"step_no": 1, "deed": None}]]),
    }


def _random_refresh_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime.combine(rng.choice(DAYS), time(1)),
        "days_back": rng.choice([None, 0, 1, 2, -1]),
        "start_date": rng.choice([None, rng.choice(DAYS)]),
        "end_date": rng.choice([None, rng.choice(DAYS)]),
    }
