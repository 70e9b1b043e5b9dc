"""Small random test tables that cover the edge cases of each type. All data is synthetic.

Values have low cardinality, so ties, duplicate keys and boundary values are common. The data is
skewed: one visitor accounts for a third of the rows.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    MICROS_PER_MINUTE,
    day,
    micros_at,
    datetime_at,
    param,
    write_deliveries,
)

OFFSETS = (
    -63,
    -61,
    -60,
    -42,
    -41,
    -29,
    -22,
    -15,
    -14,
    -10,
    -9,
    -7,
    -6,
    -5,
    -4,
    -3,
    -2,
    -1,
    0,
    1,
)
LAST_WEEK = list(range(-7, 0))
NAMES = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")
EDGE_CASE_NAMES = (
    None,
    "",
    "Page_View",
    "purchase ",
    "generate_lead",
    "größe",
    "\uffff",
    "😀",
)
EDGE_CASE_VISITORS = (None, "", "V1", "😀", "\uffff")
CHANNELS = (
    ("(direct)", "(none)", None),
    ("(direct)", None, None),
    ("news", "email", "winter"),
    ("News", "email", ""),
    (None, "organic", None),
)
PAGES = ("/", "/a", "/a?x=1", "/a#top?x", "/A", "/b/", "", "?q", "/ü😀")
BAD_DATES = (
    None,
    "",
    "20240231",
    "2024-01-27",
    " 20240128",
    "20240128\n",
    "00000101",
    "２０２４０１２８",
)
MAX_INT64 = 2**63 - 1


def write_edge_case_tables(
    output_dir: Path, seed: int, num_events: int = 4_000
) -> None:
    rng = random.Random(seed)
    feeds = {"daily": [], "intraday": []}
    for _ in range(num_events):
        row = _random_delivery(rng)
        feeds[rng.choice(["daily", "daily", "intraday"])].append(row)
        while rng.random() < 0.4:
            feeds[rng.choice(list(feeds))].append(_random_duplicate(rng, row))
    for name, rows in feeds.items():
        rng.shuffle(rows)
        write_deliveries(output_dir / f"export_{name}.parquet", rows)
    pq.write_table(_random_jobs(rng), output_dir / "warehouse_jobs.parquet")
    pq.write_table(_random_runs(rng), output_dir / "refresh_runs.parquet")


def _random_delivery(rng: random.Random) -> dict:
    def maybe_replace(default, *alternatives, rate: float = 0.1):
        return rng.choice(alternatives) if rng.random() < rate else default

    def random_channel():
        # Skew the traffic from two days ago heavily toward the direct channel.
        channel = maybe_replace(
            CHANNELS[0], None, *CHANNELS, rate=0.15 if day_offset == -2 else 1
        )
        return channel and dict(zip(("source", "medium", "campaign"), channel))

    def random_timestamp():
        minutes = rng.choice([0, 0, 1, 2, 9, 30, 31, 60, 90, 700, 1439])
        timestamp = (
            micros_at(shard_date) + minutes * MICROS_PER_MINUTE + rng.choice([0, 0, 1])
        )
        return maybe_replace(
            timestamp, None, None, -1, 0, 9 * 10**18, -9 * 10**18, rate=0.06
        )

    def random_consent():
        return maybe_replace(
            rng.choice(["Granted", "Granted", "Denied"]), None, "granted", "DENIED"
        )

    day_offset = rng.choice([*OFFSETS, *LAST_WEEK * 3])
    shard_date = day(day_offset)
    visitor_id = rng.randrange(40)
    session_id = maybe_replace(
        rng.choice([1, 2, micros_at(shard_date) // 10**6]), -MAX_INT64
    )
    params = [
        param("page_location", rng.choice(PAGES)),
        param("page_title", rng.choice(["Home", "", None])),
        param("page_referrer", rng.choice(PAGES)),
        param("ga_session_id", number=session_id),
        param(
            "engagement_time_msec",
            number=maybe_replace(rng.randrange(5_000), None, -7, MAX_INT64),
        ),
    ]
    edge_case_params = [
        None,
        {"key": "page_location", "value": None},
        param(None, "x"),
        param("ga_session_id", "7"),
        param("page_title", "both", 1),
        param("page_location", number=3),
        param("Page_Location", "/"),
        param("moves", "1") if day_offset < 0 else param("moves", number=1),
        param(f"since_{day_offset >= 0}"),
    ]
    params = rng.sample(params, rng.choice([3, 5, 5, 5]))
    params += rng.sample(edge_case_params, maybe_replace(0, 1, 2))
    rng.shuffle(params)
    return {
        "shard_date": shard_date,
        "exported_at": datetime_at(
            shard_date,
            maybe_replace(rng.choice([1, 24, 31]), -5, 48, 73, 97, 1500, rate=0.3),
        ),
        "event_date": maybe_replace(
            f"{shard_date:%Y%m%d}",
            *BAD_DATES,
            *(f"{day(rng.choice(OFFSETS)):%Y%m%d}" for _ in range(8)),
        ),
        "event_timestamp": random_timestamp(),
        "event_previous_timestamp": random_timestamp(),
        "event_name": maybe_replace(rng.choice(NAMES + NAMES[:1]), *EDGE_CASE_NAMES),
        "event_bundle_sequence_id": maybe_replace(
            rng.randrange(3), None, MAX_INT64, -MAX_INT64
        ),
        "user_pseudo_id": maybe_replace(
            maybe_replace(f"v{visitor_id}", "hot", rate=0.37), *EDGE_CASE_VISITORS
        ),
        "user_id": maybe_replace(
            None, f"v{visitor_id}", f"v{visitor_id + (visitor_id % 9 > 0)}", rate=0.3
        ),
        "is_active_user": rng.choice([True, False, None]),
        "event_params": maybe_replace(params, None, [], rate=0.04),
        "collected_traffic_source": random_channel(),
        "session_traffic_source_last_click": random_channel(),
        "privacy_info": maybe_replace(
            {"analytics_storage": random_consent(), "ads_storage": random_consent()},
            None,
        ),
        "ecommerce": maybe_replace(
            {
                "transaction_id": maybe_replace(
                    f"t{rng.randrange(90)}", None, "", "(not set)", rate=0.3
                ),
                "purchase_revenue": maybe_replace(
                    rng.randrange(400) / 4,
                    None,
                    -3.5,
                    *map(float, ("nan", "inf", "-inf")),
                ),
            },
            None,
        ),
        "device": maybe_replace(
            {"category": rng.choice(["mobile", "desktop", None])}, None
        ),
        "geo": maybe_replace({"country": rng.choice(["DE", "NA", "", None])}, None),
    }


def _random_duplicate(rng: random.Random, row: dict) -> dict:
    """Return a duplicate with the same event key. A few other fields, even dates, may differ."""
    other_row = _random_delivery(rng)
    key_columns = {
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "event_bundle_sequence_id",
    }
    changed_columns = rng.sample(
        sorted(set(row) - key_columns - {"user_id"}), rng.choice([0, 1, 1, 2, 4])
    )
    user_id = rng.choice([row["user_id"], None])
    return (
        row | {name: other_row[name] for name in changed_columns} | {"user_id": user_id}
    )


def _random_jobs(rng: random.Random) -> pa.Table:
    queries = (
        "FROM stg_web__events",
        "stg-web\n😀events",
        "STG_WEB__EVENTS",
        "stg_web_events",
        None,
    )
    bytes_billed = (
        None,
        0,
        -5,
        10,
        10,
        10,
        100,
        101,
        5_000,
        500 * 1024**3,
        500 * 1024**3 + 1,
    )
    jobs = [
        {
            "job_id": f"{rng.choice('aBé')}{i}",
            "creation_time": datetime_at(
                day(rng.choice(OFFSETS + (0,) * 10)), rng.choice([0, 11, 23.9])
            ),
            "job_type": rng.choice(["QUERY", "QUERY", "QUERY", "query", "LOAD", None]),
            "query": rng.choice(queries),
            "total_bytes_billed": MAX_INT64 if i % 50 < 2 else rng.choice(bytes_billed),
            "destination_table": rng.choice([None, "", "mart", "Mart", *"abcdefgh"]),
        }
        for i in range(500)
    ]
    return pa.Table.from_pylist(jobs)


def _random_runs(rng: random.Random) -> pa.Table:
    num_runs = 60
    lookbacks = [-1, 0, 3, 3, 7, 2**31 - 1]
    statuses = ["SUCCEEDED", "SUCCEEDED", "succeeded", "FAILED", None]
    return pa.table(
        {
            "run_id": rng.sample(range(num_runs), num_runs),
            "started_at": [
                datetime_at(day(rng.choice([*OFFSETS[:-5], 1])), rng.choice([0, 1, 7]))
                for _ in range(num_runs)
            ],
            "run_kind": rng.choices(["rolling", "backfill", "manual"], k=num_runs),
            "lookback_days": pa.array(rng.choices(lookbacks, k=num_runs), pa.int32()),
            "status": rng.choices(statuses, k=num_runs),
        }
    )
