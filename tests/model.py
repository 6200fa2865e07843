"""A plain-Python model of the screen, for checking the Spark jobs on small tables.

It reads the Parquet tables with pyarrow and follows the screening rules row
by row with no Spark involved, so a shared mistake in Spark expressions cannot
hide in both.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

KM_PER_DEGREE = 60 * 1.1515 * 1.609344
DAY_FIRST = re.compile(r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_time(text):
    if text is None:
        return None
    m = DAY_FIRST.match(text)
    if not m:
        return None
    d, mo, y, h, mi, s = (int(x) for x in m.groups())
    try:
        return datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    except ValueError:
        return None


def key(postcode):
    if postcode is None:
        return None
    return postcode.strip(" ").lstrip("0")


def _text_field(v):
    if isinstance(v, Number):
        return v.text
    return v if isinstance(v, str) else str(v) if isinstance(v, int) and not isinstance(v, bool) else None


def _int_field(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT64[0] <= v <= INT64[1] else None


class Number(float):
    """A number with a fraction or an exponent that keeps its digits."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def parse_payload(value: bytes | None) -> dict:
    empty = dict.fromkeys(["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"])
    if value is None:
        return empty
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=Number)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    out["card_id"] = _int_field(obj.get("card_id"))
    out["member_id"] = _int_field(obj.get("member_id"))
    out["pos_id"] = _int_field(obj.get("pos_id"))
    a = obj.get("amount")
    if isinstance(a, bool) or not isinstance(a, (int, float)) or (isinstance(a, float) and math.isinf(a)):
        out["amount"] = None
    else:
        out["amount"] = float(a)
    p = obj.get("postcode")
    out["postcode"], out["transaction_dt"] = (_text_field(obj.get(name)) for name in ("postcode", "transaction_dt"))
    return out


def distinct_messages(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, "txn_messages"):
        k = (r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def reject_reason(p: dict):
    if p["card_id"] is None:
        return "null_card"
    if p["amount"] is None or math.isnan(p["amount"]):
        return "bad_amount"
    if parse_time(p["transaction_dt"]) is None:
        return "bad_time"
    return None


def geo_dimension(folder: str) -> dict:
    dim = {}
    for r in sorted(rows(folder, "geo_postcodes"), key=lambda r: r["line_no"]):
        k = key(r["postcode"])
        if k not in dim:
            dim[k] = (r["lat"], r["lon"])
    return dim


def profiles(folder: str) -> dict:
    scores = {r["member_id"]: r for r in rows(folder, "member_score")}
    out = {}
    for c in rows(folder, "card_member"):
        s = scores.get(c["member_id"])
        if s is not None:
            out[c["card_id"]] = {"member_id": c["member_id"], "credit_score": s["score"], "ucl": s["ucl"],
                                 "postcode": c["postcode"]}
    return out


def km(lat1, lon1, lat2, lon2):
    r1, r2 = math.radians(lat1), math.radians(lat2)
    c = math.sin(r1) * math.sin(r2) + math.cos(r1) * math.cos(r2) * math.cos(math.radians(lon1 - lon2))
    return math.degrees(math.acos(min(max(c, -1.0), 1.0))) * KM_PER_DEGREE


def screen(records, profile_of, dim, min_score=200, max_kmh=500.0, initial=None):
    """records: dicts with order (tuple), card_id, amount, postcode, txn_ts, ... in any order."""
    by_card = {}
    for r in records:
        by_card.setdefault(r["card_id"], []).append(r)
    out = []
    for card, rs in by_card.items():
        rs.sort(key=lambda r: r["order"])
        state = (initial or {}).get(card)
        for r in rs:
            prof = profile_of.get(card)
            verdict = dict(r, prev=state)
            if prof is None:
                verdict.update(status="fraud", reason="unknown_card")
            elif r["amount"] > (prof["ucl"] if prof["ucl"] is not None else 0.0):
                verdict.update(status="fraud", reason="ucl")
            elif (prof["credit_score"] if prof["credit_score"] is not None else 0) < min_score:
                verdict.update(status="fraud", reason="score")
            else:
                why = None
                if state is not None and state["postcode"] is not None:
                    a = dim.get(key(state["postcode"]), (None, None))
                    b = dim.get(key(r["postcode"]), (None, None))
                    if None not in a and None not in b:
                        hours = (r["txn_ts"] - state["txn_ts"]).total_seconds() / 3600
                        if hours <= 0:
                            why = "time_order"
                        elif km(a[0], a[1], b[0], b[1]) / hours > max_kmh:
                            why = "speed"
                if why is None:
                    verdict.update(status="genuine", reason="ok")
                    state = {"order": r["order"], "postcode": r["postcode"], "txn_ts": r["txn_ts"]}
                else:
                    verdict.update(status="fraud", reason=why)
            out.append(verdict)
    return out


def classify(folder: str, min_score=200, max_kmh=500.0):
    recs = []
    for m in distinct_messages(folder):
        p = parse_payload(m["value"])
        if reject_reason(p) is not None:
            continue
        recs.append(dict(p, order=(m["partition"], m["offset"]), partition=m["partition"], offset=m["offset"],
                         txn_ts=parse_time(p["transaction_dt"])))
    return screen(recs, profiles(folder), geo_dimension(folder), min_score, max_kmh)


def cell_int(text):
    if text is None:
        return 0
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else 0


def cell_double(text):
    if text is None:
        return 0.0
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) else 0.0


def cell_text(text):
    return None if text in (None, "", "None") else text


def stored_profiles(folder: str) -> tuple[dict, dict]:
    """(profiles, starting state) read from the stored profile cells."""
    profs, start = {}, {}
    for r in rows(folder, "card_lookup"):
        profs[r["card_id"]] = {"credit_score": cell_int(r["credit_score"]), "ucl": cell_double(r["ucl"])}
        pc, ts = cell_text(r["postcode"]), parse_time(cell_text(r["transaction_dt"]))
        if pc is not None and ts is not None:
            start[r["card_id"]] = {"order": None, "postcode": pc, "txn_ts": ts}
    return profs, start


def classify_stored(folder: str):
    recs = []
    for m in distinct_messages(folder):
        p = parse_payload(m["value"])
        if reject_reason(p) is not None:
            continue
        recs.append(dict(p, order=(m["partition"], m["offset"]), partition=m["partition"], offset=m["offset"],
                         txn_ts=parse_time(p["transaction_dt"])))
    profs, start = stored_profiles(folder)
    return screen(recs, profs, geo_dimension(folder), initial=start)


def history_screen(folder: str):
    recs = []
    for r in rows(folder, "txn_history"):
        ts = parse_time(r["transaction_dt"])
        if r["card_id"] is None or r["amount"] is None or math.isnan(r["amount"]) or ts is None:
            continue
        recs.append(dict(r, order=(r["line_no"],), txn_ts=ts))
    return screen(recs, profiles(folder), geo_dimension(folder))
