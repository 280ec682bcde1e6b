"""A small synthetic test extract in which nearly every value is an edge case.

Values are sampled from short lists to produce key collisions, duplicate rows and cyclic ID changes.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from posmart.sources.extract import SCHEMAS
from posmart.sources.feeds import FEEDS, SNAPSHOT_FEEDS, Feed

VALID_DATES = [
    *(
        "00020101",
        "15821010",
        "19991231",
        "20220331",
        "20220401",
        "20220430",
        "20220501",
    ),
    *(
        "20220701",
        "20230701",
        "20240229",
        "20240310",
        "20240621",
        "20240622",
        "20240702",
    ),
    *("20240703", "20240721", "20240731", "99990601"),
    *(
        "20240506",
        "20240513",
        "20240520",
        "20240527",
        "20240603",
        "20240610",
        "20240617",
    ),
]
INVALID_DATES = [
    "20230229",
    "00000101",
    "2024070",
    "２０２４０７０１",
    "20240701\n",
    " 20240701",
    "+2024071",
]
TIMES = ["000000", "085959", "090000", "113000", "235959"] * 4 + [
    "240000",
    "235960",
    "83000",
]
IDS = [
    "0000000000",
    "1",
    "01",
    "2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "9" * 25,
    "Ａ",
    "a ",
]
CODES = ["1", "01", "2", "9", "10", "a", "A", "𠮷", "ｱ"]
TEXTS = [
    "x",
    "X",
    "x ",
    "it's",
    "'",
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    '"\\',
    "𠮷",
    "ｱ",
    "�",
    "#",
]
AMOUNTS = [
    "0",
    "1",
    "1",
    "2",
    "-1",
    "198",
    "0.000000001",
    "-0.333333333",
    "123456789012345.123456789",
]
VALID_NUMBER_STRINGS = [" 5 ", "+5", "5.00", "1e2", "-1.5E-3", "0.0000000005", "007"]
INVALID_NUMBER_STRINGS = ["1,280", "５", "-", "5d", "1_0", "\t5", "NaN", "9" * 30]
DELIVERY_DATE_STRINGS = [
    "20220401",
    "20220502",
    "20240607",
    "20240622",
    "20240630",
    "20240702",
]
DELIVERY_DATES = [date.fromisoformat(day) for day in DELIVERY_DATE_STRINGS]

VALUES_BY_COLUMN = {
    "purchase_date": VALID_DATES * 3 + INVALID_DATES,
    "purchase_time": TIMES,
    "office": ["1", "1", "1", "9", "unlisted"],
    "posnumber": ["1"],
    "sheetnumber": ["1", "01"],
    "dummy": ["x", "x", "x", "y"],
    "birthyear": [0, 1904, 1905, 1980, 2024, 9999, -(2**63)],
    "admission_date": [0, 2020101, 20220415, 20240229, 20230229, 99999999, -2020101],
    "delivery_date": DELIVERY_DATES,
    **dict.fromkeys(["member", "member_code", "old_id", "new_id"], IDS),
    **dict.fromkeys(
        ["amount", "quantity", "profit"], [Decimal(text) for text in AMOUNTS]
    ),
}
EDGE_CASE_FILE_NAMES = [
    *(
        "data/",
        "brand.csv.gz",
        "data/Brand.csv.gz",
        "data/old/maker.csv.gz",
        "a.b/maker.csv.gz",
    ),
    *(
        "data/office",
        "data/item.2024.csv.gz",
        "data/diff__20240701.csv.gz",
        "data/transaction.csv.gz",
    ),
    *(
        "data/diff_transaction_20240732.csv.gz",
        "data/diff_jan_00000000.csv.gz",
        "data/maker\n.csv.gz",
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    row_counts = {
        "transaction_source": 700,
        "jan_source": 30,
        "member_source": 40,
        "old_new_id_source": 17,
    }
    row_counts |= {feed.table: 9 for feed in SNAPSHOT_FEEDS}
    feed_tables = {}
    for feed in FEEDS.values():
        rows = [_generate_row(rng, feed) for _ in range(row_counts[feed.table])]
        feed_tables[feed.table] = rows + rng.sample(rows, len(rows) // 8)
    return (
        feed_tables
        | _generate_uploads(rng, feed_tables["transaction_source"])
        | {"run_history": _generate_runs(rng)}
    )


def write_extract(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_row(rng: Random, feed: Feed) -> dict:
    row = {"delivery_date": rng.choice(DELIVERY_DATES)}
    for field in feed.fields:
        choices = VALUES_BY_COLUMN.get(
            field.name, TEXTS if field.name.endswith("name") else CODES
        )
        row[field.name] = (
            None if field.nullable and rng.random() < 0.15 else rng.choice(choices)
        )
    return row


def _generate_uploads(rng: Random, staged_sales: list[dict]) -> dict[str, list[dict]]:
    days = ["20220401", "20240630", "20240702", "20240703", "20240725"]
    file_names = [f"data/diff_transaction_{rng.choice(days)}.csv.gz" for _ in range(14)]
    file_names += [
        f"data/{stem}.csv.gz"
        for feed in FEEDS
        for stem in (feed, f"diff_{feed}_20240705")
    ]
    file_names += EDGE_CASE_FILE_NAMES
    rng.shuffle(file_names)
    notices = []
    raw_records = [(-1, "an upload that never finished")]
    for arrival_id, file_name in enumerate(file_names):
        feed = FEEDS[
            max((feed for feed in FEEDS if feed in file_name), key=len, default="brand")
        ]
        notice = {
            "arrival_id": arrival_id,
            "arrived_at": datetime(2024, 7, 5),
            "bucket": "b",
            "name": file_name,
        }
        notices += [notice | {"size": rng.choice([0, 100, 101])}] * rng.choice(
            [1, 1, 2]
        )
        error_rate = rng.choice([0, 0, 0.4])
        for _ in range(rng.choice([0, 1, 12, 30, 30])):
            row = (
                rng.choice(staged_sales[:40])
                if feed.daily
                else _generate_row(rng, feed)
            )
            raw_records.append(
                (
                    arrival_id,
                    _generate_csv_record(
                        rng, [row[name] for name in feed.columns], error_rate
                    ),
                )
            )
    records = [
        {"record_id": record_id, "arrival_id": arrival_id, "record_text": text}
        for record_id, (arrival_id, text) in enumerate(raw_records)
    ]
    return {"landing_files": notices, "landing_records": records}


def _generate_csv_record(rng: Random, values: list, error_rate: float) -> str:
    inject_errors = rng.random() < error_rate
    fields = []
    for value in values:
        text = "" if value is None else str(value)
        if isinstance(value, Decimal) and rng.random() < 0.1:
            text = rng.choice(VALID_NUMBER_STRINGS)
        if inject_errors and rng.random() < 0.3:
            text = "" if isinstance(value, str) else rng.choice(INVALID_NUMBER_STRINGS)
        must_quote = text.startswith("'") or "," in text or "\n" in text
        fields.append(
            "'" + text.replace("'", "''") + "'"
            if must_quote or rng.random() < 0.2
            else text
        )
    field_count = (
        rng.choice([0, 2, len(fields)])
        if inject_errors
        else len(fields) + rng.choice([0, 0, 1, 2])
    )
    return ",".join([*fields, "", "'sur\nplus'"][:field_count])


def _generate_runs(rng: Random) -> list[dict]:
    timestamps = [
        None,
        *(
            datetime(2024, 3, 10, 1) + timedelta(minutes=20 * step)
            for step in range(12)
        ),
    ]
    return [
        {
            "run_id": run_id,
            "start_time": rng.choice(timestamps),
            "end_time": rng.choice(timestamps),
            "job_type": rng.choice(["QUERY", "QUERY", "QUERY", "query", "LOAD"]),
            "statement_type": rng.choice(
                ["SCRIPT", "SCRIPT", "SCRIPT", "SELECT", None]
            ),
            "state": rng.choice(["DONE", "DONE", "RUNNING", "done"]),
            "error_result": rng.choice(
                [None, None, {"reason": None}, {"reason": "stopped"}]
            ),
        }
        for run_id in rng.sample(range(1000), 80)
    ]
