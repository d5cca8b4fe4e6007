"""Generate a small, fully synthetic dataset with many edge cases.

Timestamps use a few fixed offsets, so ties and exact boundary values are common. One user, one session and one event
id are hot keys. Values are sampled from pools that include nulls, empty and non-ASCII text, and out-of-range numbers.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import time_at, event, write_data

USERS = [f"USR_{i}" for i in range(1, 25)] + [
    "",
    "usr_1",
    " USR_2",
    "USR_\U0001f600",
    "USR_\uffee",
]
PRODUCTS = [f"PROD_{i}" for i in (1, 2, 10, 25, 50, 100)] + ["", "PR\u00d6D"]
EVENT_TYPES = ["view"] * 6 + ["cart"] * 3 + ["purchase"] * 3 + ["View", None]

# Synthetic PII, much of it deliberately malformed.
ATTRIBUTES = {
    "full_name": ["Ann Lee", "Abe", "", None, "\U0001f600 Smile", " padded"],
    "email": [f"u{i}@shop.example" for i in range(30)]
    + [" U1@SHOP.example ", "a@b@c", "no-at", "@", "", None],
    "credit_card_num": [f"0000-0000-0000-{i:04d}" for i in range(30)]
    + ["0000000000000001", "123", "", None],
    "ip_address": [
        "10.1.2.3",
        "10.9.9.3",
        "1.2.3",
        "1.2.3.4.5.6.7",
        "...",
        "::1",
        None,
    ],
}


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables, and return the data directory."""
    rng = random.Random(seed)
    silver = _generate_silver_events(rng)
    corrupted_rows = [{**row, "session_id": None} for row in rng.sample(silver, 15)]
    return write_data(
        data_dir,
        landing_lines=_generate_landing_lines(rng),
        bronze_events=_generate_bronze_events(rng),
        silver_events=silver,
        silver_backup=rng.sample(silver, len(silver) - 60)
        + rng.sample(silver, 20)
        + corrupted_rows,
        dim_users=[_generate_user(rng, user_id) for user_id in rng.sample(USERS, 24)],
        users_reload=[
            _generate_user(rng, user_id) for user_id in rng.sample(USERS, 24)
        ],
        user_changes=_generate_user_changes(rng),
        **_generate_table_metadata(rng),
    )


def _generate_silver_events(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1500):
        is_hot_key = i % 3 == 0
        day = rng.choice([-30, -23, -9, -8, -2, -1, 0, 1, 5, 6, 7]) if i % 4 else 0
        event_time = time_at(
            days=day,
            minutes=rng.choice([-30, -1, 0, 0, 0, 30, 61]),
            seconds=rng.choice([0, 0, 0, 30, 1e-6]),
        )
        rows.append(
            event(
                rng.choice(EVENT_TYPES),
                event_time,
                event_id=f"e{rng.randrange(1200)}",
                user_id="USR_1" if is_hot_key else rng.choice(USERS),
                session_id=(
                    "endless"
                    if is_hot_key
                    else rng.choice(["s1", "s2", "s3", "", None])
                ),
                product_id=(
                    f"PROD_{rng.randrange(120)}" if i % 6 == 0 else rng.choice(PRODUCTS)
                ),
                quantity=rng.choice([1, 1, 2, 3, 5] * 20 + [0, -2, 2**31 - 1]),
                unit_price=rng.choice(
                    [5.0, 1.005, 2.675, 19.99] * 30
                    + [float("nan"), float("inf"), 1e300, -0.125]
                ),
                processing_timestamp=event_time
                + timedelta(days=rng.choice([0, 0, 0, 8])),
            )
        )
    large_purchases = [
        event("purchase", user_id="USR_9", product_id="PROD_2", unit_price=9e15)
    ] * 2
    return [
        *rows,
        *[rows[1]] * 60,
        *large_purchases,
        event("purchase", time_at(days=-20200, hours=-1)),
    ]


def _generate_payload(rng: random.Random, minute: int) -> dict:
    event_time = time_at(minutes=minute + rng.choice([-10, -5, -1, 0, 0, 1, 4]))
    timestamp_strings = [
        event_time.isoformat(),
        f"{event_time:%Y-%m-%d %H:%M:%S}",
        f" {event_time + timedelta(hours=2):%Y-%m-%dT%H:%M:%S}+02:00",
    ]
    return {
        "id": rng.choice(["1", "2", "x", "99999999999999999999", None]),
        "event_id": rng.choice(
            ["hot", "hot", "", None, *[f"e{rng.randrange(1170, 1260)}"] * 4]
        ),
        "user_id": rng.choice([*USERS, None, *["USR_1"] * 15]),
        "session_id": rng.choice(["s1", "", None]),
        "product_id": rng.choice([*PRODUCTS, *PRODUCTS, None]),
        "event_type": rng.choice(EVENT_TYPES),
        "quantity": rng.choice(
            ["1", "2", " 3 ", "+4"] * 6
            + ["0", "-1", "1.5", "", "2147483648", "\t1", None]
        ),
        "unit_price": rng.choice(
            ["1.005", "19.99", "1.25E1", ".5"] * 6
            + ["0", "-3", "NaN", "1e999", "5d", None]
        ),
        "event_timestamp": rng.choice(
            timestamp_strings * 8
            + ["2025-01-01", "2025-02-30", "2025-01-01T00:00", "2025", None]
        ),
    }


def _generate_bronze_events(rng: random.Random) -> list[dict]:
    rescued_data = [
        '{"Quantity":"2","QUANTITY":null,"User_Id":"USR_3","USER_ID":"USR_4"}',
        '{"Session_Id":"first","Session_Id":"last","ID":7}',
        '{"email":"old@shop.example","email":"leak@shop.example","EMAIL":"x","Ip_Address":4,"note":"full_name"}',
        '{"full_name":"\\u00c9mile","nested":{"email":"kept@shop.example"},"credit_card_num":"12"}',
        '{"email":"cut off',
        "[1]",
    ]
    rows = []
    for _ in range(900):
        batch_index = rng.randrange(12)
        lineage = {
            "_ingested_at": time_at(minutes=batch_index * 3),
            "_source_file": f"f{batch_index + rng.randrange(2)}",
        }
        rows.append(
            {
                **_generate_payload(rng, batch_index * 3),
                **lineage,
                "_rescued_data": rng.choice(rescued_data + [None] * 20),
            }
        )
    row_without_event_time = {
        "_ingested_at": time_at(minutes=-1),
        "_source_file": "untimed",
    }
    return [*rows, *rng.sample(rows, 50), row_without_event_time]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    extra_fields = [
        {"device": "t\u00e9l\u00e9"},
        {"Device": 1},
        {"a.b `c`": [1, {"x": "]"}]},
        {"coupon": None},
    ]
    extra_fields += [
        {"QUANTITY": 2},
        {"_source_file": "spoofed"},
        {"email": "leak@shop.example"},
        {"_day": True},
        {"": 0},
    ]
    lines = []
    for i in range(600):
        day = rng.randrange(3)
        fields = {
            **_generate_payload(rng, day * 6),
            **rng.choice(extra_fields[: 3 * day + 3] + [{}] * 6),
        }
        text = json.dumps(fields, separators=(",", ":"))
        line = rng.choice(
            [text] * 60 + ["", "  ", "17", "[{}]", text[:40], text + " x", f" {text} "]
        )
        lines.append(
            {
                "source_file": f"f{i % 40}",
                "line_no": i,
                "landed_at": time_at(days=day),
                "raw_line": line,
            }
        )
    return lines


def _generate_user(rng: random.Random, user_id: str) -> dict:
    # Each user has only two possible sets of attributes, so that many updates are no-ops.
    user_rng = random.Random(f"{user_id} {rng.randrange(2)}")
    return {
        "user_id": user_id,
        **{name: user_rng.choice(pool) for name, pool in ATTRIBUTES.items()},
    }


def _generate_user_changes(rng: random.Random) -> list[dict]:
    change_types = ["insert", "update_preimage", "update_postimage", "delete", "DELETE"]
    keys = {
        (
            rng.choice(USERS[:20] + ["USR_1"] * 12),
            rng.randrange(40),
            rng.choice(change_types),
        )
        for _ in range(400)
    }
    rows = [
        {
            **_generate_user(rng, user_id),
            "_change_type": change_type,
            "_commit_version": version,
            "_commit_timestamp": time_at(days=version - 30 + rng.choice([0, 0, 0, 3])),
        }
        for user_id, version, change_type in sorted(keys)
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 30)


def _generate_table_metadata(rng: random.Random) -> dict[str, list[dict]]:
    qualified_names = [
        (catalog, schema, name)
        for catalog in "pq"
        for schema in ("silver", "gold", "backup")
        for name in "ab"
    ]
    tables = [
        {
            "table_id": table_id,
            "catalog_name": catalog,
            "schema_name": schema,
            "table_name": name,
        }
        for table_id, (catalog, schema, name) in enumerate(qualified_names[:-1])
    ]
    history = [
        {
            "table_id": table_id,
            "commit_version": version,
            "committed_at": time_at(
                days=(
                    rng.choice([-90, -70])
                    if table_id == 1
                    else rng.choice([-70, -50, -4, 0, 10])
                )
            ),
            "operation_name": "APPEND",
        }
        for table_id in [*range(9), 99]
        for version in rng.sample(range(12), 8)
    ]
    files = [
        {
            "file_path": f"file_{i}",
            "table_id": rng.choice([0, 0, 0, 1, 2, 4, 5, 9, 10, 99]),
            "added_version": rng.randrange(14),
            "removed_version": rng.choice([None, rng.randrange(14)]),
            "size_bytes": rng.randrange(10**9),
            "row_count": rng.choice([None, rng.randrange(1000)]),
            "min_product_id": rng.choice([None, *PRODUCTS]),
            "max_product_id": rng.choice([None, *PRODUCTS]),
        }
        for i in range(300)
    ]
    return {"stored_tables": tables, "table_history": history, "table_files": files}
