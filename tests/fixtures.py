"""Small hand-built tables for the screening tests.

All cards, members, postcodes and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

GEO = [("10001", 40.0, -74.0), ("10002", 41.0, -74.0), ("10003", 49.0, -74.0), ("00501", 40.0, -74.0)]

# (seq, card, amount, postcode, time, expected status, expected reason)
GOLDEN = [
    (1, 1, 100.0, "10003", "10:00:00", "genuine", "ok"),
    (2, 1, 1000.0, "10003", "11:00:00", "genuine", "ok"),
    (3, 1, 1000.01, "10003", "11:30:00", "fraud", "ucl"),
    (4, 1, 10.0, "10001", "13:00:00", "fraud", "speed"),
    (5, 1, 10.0, "10001", "13:00:01", "fraud", "speed"),
    (6, 1, 10.0, "10001", "13:01:00", "genuine", "ok"),
    (7, 1, 10.0, "10001", "13:01:00", "fraud", "time_order"),
    (8, 1, 10.0, "10001", "12:00:00", "fraud", "time_order"),
    (9, 1, 10.0, "99999", "13:02:00", "genuine", "ok"),
    (10, 1, 10.0, "10003", "13:03:00", "genuine", "ok"),
    (11, 2, 10.0, "10001", "10:00:00", "fraud", "score"),
    (12, 2, 5000.0, "10001", "11:00:00", "fraud", "ucl"),
    (13, 3, 10.0, "501", "10:00:00", "genuine", "ok"),
    (14, 3, 10.0, "10002", "10:10:00", "fraud", "speed"),
    (15, 4, 10.0, "10001", "10:00:00", "fraud", "unknown_card"),
    (16, 9, 0.0, "10001", "10:00:00", "fraud", "unknown_card"),
    (17, None, 10.0, "10001", "10:00:00", "rejected", "null_card"),
    (18, 1, None, "10001", "14:00:00", "rejected", "bad_amount"),
    (19, 1, 10.0, "10001", "junk", "rejected", "bad_time"),
]


def payload(card, amount, postcode, time_text, member=None) -> bytes:
    when = time_text if time_text == "junk" else f"01-01-2018 {time_text}"
    obj = {"card_id": card, "member_id": member if member is not None else card, "amount": amount,
           "pos_id": 1, "postcode": postcode, "transaction_dt": when}
    return json.dumps(obj).encode()


def write_tables(folder: str, messages: list[tuple[int, int, bytes | None]] | None = None) -> None:
    """Write the golden tables; `messages` overrides the topic as (partition, offset, value)."""
    ts = datetime(2017, 1, 1, tzinfo=timezone.utc)
    pq.write_table(pa.table({
        "line_no": pa.array(range(1, len(GEO) + 1), pa.int64()),
        "postcode": [g[0] for g in GEO], "lat": [g[1] for g in GEO], "lon": [g[2] for g in GEO],
        "place": ["p"] * len(GEO), "state": ["s"] * len(GEO)}), f"{folder}/geo_postcodes.parquet")
    pq.write_table(pa.table({
        "card_id": pa.array([1, 2, 3, 4], pa.int64()), "member_id": pa.array([1, 2, 3, 4], pa.int64()),
        "postcode": ["10001"] * 4, "city": ["x"] * 4, "country": ["y"] * 4,
        "member_joined": pa.array([ts] * 4, pa.timestamp("us", tz="UTC")),
        "card_issued": ["01/20"] * 4}), f"{folder}/card_member.parquet")
    pq.write_table(pa.table({
        "member_id": pa.array([1, 2, 3], pa.int64()), "score": pa.array([700, 199, 200], pa.int32()),
        "ucl": [1000.0, 1000.0, 1000.0],
        "scored_at": pa.array([ts] * 3, pa.timestamp("us", tz="UTC"))}), f"{folder}/member_score.parquet")
    if messages is None:
        messages = [(0, seq, payload(card, amount, pc, t)) for seq, card, amount, pc, t, _, _ in GOLDEN]
    pq.write_table(pa.table({
        "partition": pa.array([m[0] for m in messages], pa.int32()),
        "offset": pa.array([m[1] for m in messages], pa.int64()),
        "msg_ts": pa.array([ts] * len(messages), pa.timestamp("us", tz="UTC")),
        "key": pa.array([None] * len(messages), pa.binary()),
        "value": pa.array([m[2] for m in messages], pa.binary())}), f"{folder}/txn_messages.parquet")
    pq.write_table(pa.table({
        "card_id": pa.array([1, 3], pa.int64()), "credit_score": ["700", " 200 "], "ucl": ["1000", "None"],
        "postcode": ["10003", ""], "transaction_dt": ["01-01-2018 09:00:00", ""]}),
        f"{folder}/card_lookup.parquet")
