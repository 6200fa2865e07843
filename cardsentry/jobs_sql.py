"""Reference SQL (DuckDB dialect) stating what each job in `jobs` returns.

Each constant is a complete query over the input tables registered as views
under their names (txn_messages, card_member, member_score, geo_postcodes,
card_lookup, txn_history). The tests run them with DuckDB and compare their
rows with the Spark jobs'. They are written for clarity on small tables, not
for speed: the per-card screen, for instance, is a recursive query that
advances every card by one transaction per step.
"""

from __future__ import annotations

# -- shared pieces -------------------------------------------------------------

# Comparable postcode text: trim spaces at both ends, then drop leading zeros.
_KEY = "ltrim(trim({0}, ' '), '0')"

# Day-first time 'd-M-yyyy H:m:s' (one or two digits, four-digit year) as a UTC timestamp.
_DAY_FIRST = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _time(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '{_DAY_FIRST}', {i}) AS INTEGER)" for i in range(1, 7)]
    return (f"CASE WHEN regexp_matches({col}, '{_DAY_FIRST}') AND {parts[5]} < 60 "
            f"THEN try(make_timestamp({parts[2]}, {parts[1]}, {parts[0]}, {parts[3]}, {parts[4]}, {parts[5]})) END")


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    cosine = (f"sin(radians({lat1})) * sin(radians({lat2})) + cos(radians({lat1})) * cos(radians({lat2})) "
              f"* cos(radians({lon1} - {lon2}))")
    return (f"(CASE WHEN {lat1} = {lat2} AND {lon1} = {lon2} THEN 0.0 "
            f"ELSE degrees(acos(least(greatest({cosine}, -1.0), 1.0))) * 60 * 1.1515 * 1.609344 END)")


def _int_field(name: str) -> str:
    return (f"CASE WHEN try(json_type(j, '$.{name}')) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS BIGINT) END AS {name}")


# One row per distinct topic record, parsed; plus its time and first failed check.
_PARSED = f"""
msg AS (
    SELECT "partition", "offset", any_value(value) AS value
    FROM txn_messages GROUP BY "partition", "offset"
),
txt AS (
    SELECT "partition", "offset", try(decode(value)) AS raw_value FROM msg
),
js AS (
    SELECT *, CASE WHEN try(json_type(raw_value)) = 'OBJECT' THEN raw_value END AS j FROM txt
),
parsed AS (
    SELECT "partition", "offset", raw_value,
        {_int_field("card_id")},
        {_int_field("member_id")},
        CASE WHEN try(json_type(j, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS amount,
        {_int_field("pos_id")},
        CASE WHEN try(json_type(j, '$.postcode')) = 'VARCHAR' THEN json_extract_string(j, '$.postcode')
             WHEN try(json_type(j, '$.postcode')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.postcode') AS VARCHAR) END AS postcode,
        CASE WHEN try(json_type(j, '$.transaction_dt')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract_string(j, '$.transaction_dt') END AS transaction_dt
    FROM js
),
checked AS (
    SELECT *, {_time("transaction_dt")} AS txn_ts,
        CASE WHEN card_id IS NULL THEN 'null_card'
             WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount'
             WHEN {_time("transaction_dt")} IS NULL THEN 'bad_time' END AS reject_reason
    FROM parsed
)"""

_GEO = f"""
geo_lines AS (
    SELECT line_no, postcode, lat, lon, {_KEY.format("postcode")} AS postcode_key FROM geo_postcodes
),
dim AS (
    SELECT postcode_key, line_no AS first_line_no, lat, lon, lines FROM (
        SELECT *, row_number() OVER (PARTITION BY postcode_key ORDER BY line_no) AS r,
               count(*) OVER (PARTITION BY postcode_key) AS lines
        FROM geo_lines) WHERE r = 1
)"""

_PROFILES = """
profiles AS (
    SELECT c.card_id, c.member_id, s.score AS credit_score, s.ucl, c.postcode,
           CAST(NULL AS TIMESTAMP) AS last_txn_ts
    FROM card_member c JOIN member_score s ON c.member_id = s.member_id
)"""

# Stored profile cells read with the screen's defaults.
_STORED = f"""
stored AS (
    SELECT card_id,
        coalesce(CASE WHEN regexp_matches(trim(credit_score, ' '), '^[+-]?[0-9]+$')
                      THEN TRY_CAST(trim(credit_score, ' ') AS INTEGER) END, 0) AS credit_score,
        coalesce(CASE WHEN regexp_matches(trim(ucl, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                      THEN TRY_CAST(trim(ucl, ' ') AS DOUBLE) END, 0.0) AS ucl,
        CASE WHEN postcode IN ('', 'None') THEN NULL ELSE postcode END AS last_postcode,
        {_time("CASE WHEN transaction_dt IN ('', 'None') THEN NULL ELSE transaction_dt END")} AS last_txn_ts
    FROM card_lookup
)"""


def _walk(source: str, order: list[str], start: str | None = None, min_score: str = "200",
          max_kmh: str = "500", group: str = "card_id") -> str:
    """Recursive per-card screen over `source` rows (columns: group keys, order, pre, postcode, lat, lon, ts).

    `start` optionally names a relation (card_id, s_pc, s_ts, s_lat, s_lon) of starting places.
    The result `walk` has one row per input row with status, reason and the
    reference it met (p_* columns). In the recursive step the new reason is
    named `rsn`, because `reason` there would name the previous step's column.
    """
    order_sql = ", ".join(f'"{c}"' for c in order)
    keys = [k.strip() for k in group.split(",")]
    join_keys = " AND ".join(f"r.{k} = w.{k}" for k in keys)
    prev_order = ", ".join(f"w.n_{c} AS p_{c}" for c in order)
    new_order = ", ".join(f"CASE WHEN rsn = 'ok' THEN r.\"{c}\" ELSE w.n_{c} END AS n_{c}" for c in order)
    first_prev = ", ".join(f"CAST(NULL AS BIGINT) AS p_{c}" for c in order)
    first_new = ", ".join(f"CASE WHEN reason = 'ok' THEN r.\"{c}\" END AS n_{c}" for c in order)
    order_cols = ", ".join(f'r."{c}"' for c in order)

    def decide(pc, ts, lat, lon):
        return (f"CASE WHEN r.pre IS NOT NULL THEN r.pre "
                f"WHEN {pc} IS NULL OR {ts} IS NULL OR {lat} IS NULL OR {lon} IS NULL "
                f"OR r.lat IS NULL OR r.lon IS NULL THEN 'ok' "
                f"WHEN r.ts - {ts} <= 0 THEN 'time_order' "
                f"WHEN {_km(lat, lon, 'r.lat', 'r.lon')} / ((r.ts - {ts}) / 3600.0) > {max_kmh} THEN 'speed' "
                f"ELSE 'ok' END")

    if start:
        anchor_from = f"numbered r LEFT JOIN {start} st ON st.card_id = r.card_id"
        s = ("st.s_pc", "st.s_ts", "st.s_lat", "st.s_lon")
    else:
        anchor_from = "numbered r"
        s = ("CAST(NULL AS VARCHAR)", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)")
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {order_sql}) AS rn FROM {source}
),
walk AS (
    SELECT {", ".join("r." + k for k in keys)}, r.rn, {order_cols},
        {decide(*s)} AS reason,
        {first_prev}, {s[0]} AS p_postcode, {s[1]} AS p_ts, {s[2]} AS p_lat, {s[3]} AS p_lon,
        {first_new},
        CASE WHEN reason = 'ok' THEN r.postcode ELSE {s[0]} END AS n_postcode,
        CASE WHEN reason = 'ok' THEN r.ts ELSE {s[1]} END AS n_ts,
        CASE WHEN reason = 'ok' THEN r.lat ELSE {s[2]} END AS n_lat,
        CASE WHEN reason = 'ok' THEN r.lon ELSE {s[3]} END AS n_lon
    FROM {anchor_from} WHERE r.rn = 1
    UNION ALL
    SELECT {", ".join("r." + k for k in keys)}, r.rn, {order_cols},
        {decide("w.n_postcode", "w.n_ts", "w.n_lat", "w.n_lon")} AS rsn,
        {prev_order}, w.n_postcode, w.n_ts, w.n_lat, w.n_lon,
        {new_order},
        CASE WHEN rsn = 'ok' THEN r.postcode ELSE w.n_postcode END,
        CASE WHEN rsn = 'ok' THEN r.ts ELSE w.n_ts END,
        CASE WHEN rsn = 'ok' THEN r.lat ELSE w.n_lat END,
        CASE WHEN rsn = 'ok' THEN r.lon ELSE w.n_lon END
    FROM walk w JOIN numbered r ON {join_keys} AND r.rn = w.rn + 1
)"""


def _screen_rows(profile_rel: str, min_score: str = "200") -> str:
    return f"""
screen_rows AS (
    SELECT c."partition", c."offset", c.card_id, c.member_id, c.amount, c.pos_id, c.postcode, c.txn_ts,
        CASE WHEN p.card_id IS NULL THEN 'unknown_card'
             WHEN c.amount > coalesce(p.ucl, 0) THEN 'ucl'
             WHEN coalesce(p.credit_score, 0) < {min_score} THEN 'score' END AS pre,
        d.lat, d.lon, epoch(c.txn_ts) AS ts
    FROM checked c
    LEFT JOIN {profile_rel} p ON p.card_id = c.card_id
    LEFT JOIN dim d ON d.postcode_key = {_KEY.format("c.postcode")}
    WHERE c.reject_reason IS NULL
)"""


_TOPIC_ORDER = ["partition", "offset"]

_CLASSIFY_BASE = ("WITH RECURSIVE " + _PARSED + "," + _GEO + "," + _PROFILES + "," + _screen_rows("profiles")
                  + "," + _walk("screen_rows", _TOPIC_ORDER) + """,
verdicts AS (
    SELECT s."partition", s."offset", s.card_id, s.member_id, s.amount, s.pos_id, s.postcode, s.txn_ts,
        CASE WHEN w.reason = 'ok' THEN 'genuine' ELSE 'fraud' END AS status, w.reason,
        s.pre, s.lat, s.lon, w.p_partition, w.p_offset, w.p_postcode, w.p_ts, w.p_lat, w.p_lon
    FROM walk w JOIN screen_rows s ON s."partition" = w."partition" AND s."offset" = w."offset"
)""")

# -- topic records -------------------------------------------------------------

PARSE_TRANSACTIONS_SQL = "WITH " + _PARSED + """
SELECT "partition", "offset", card_id, member_id, amount, pos_id, postcode, transaction_dt FROM parsed"""

DROP_NULL_CARD_SQL = "WITH " + _PARSED + """
SELECT "partition", "offset", card_id, member_id, amount, pos_id, postcode, transaction_dt
FROM parsed WHERE card_id IS NOT NULL"""

REJECT_QUARANTINE_SQL = "WITH " + _PARSED + """
SELECT "partition", "offset", raw_value, reject_reason AS reason FROM checked WHERE reject_reason IS NOT NULL"""

RAW_STREAM_TAP_SQL = """
SELECT "partition", "offset", try(decode(value)) AS raw_value
FROM (SELECT "partition", "offset", any_value(value) AS value FROM txn_messages GROUP BY "partition", "offset")
"""

REPEATED_PAYLOADS_SQL = """
WITH msg AS (
    SELECT "partition", "offset", any_value(value) AS value FROM txn_messages GROUP BY "partition", "offset"
),
groups AS (
    SELECT value, min(("partition", "offset")) AS first, count(*) AS copies
    FROM msg WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
)
SELECT m."partition", m."offset", g.first[1] AS first_partition, g.first[2] AS first_offset, g.copies
FROM msg m JOIN groups g ON m.value = g.value
WHERE (m."partition", m."offset") <> g.first
"""

MEMBER_MISMATCH_SQL = "WITH " + _PARSED + """
SELECT p."partition", p."offset", p.card_id, p.member_id AS sent_member_id, c.member_id AS card_member_id
FROM parsed p JOIN card_member c ON c.card_id = p.card_id
WHERE p.member_id IS NULL OR p.member_id <> c.member_id"""

# -- postcodes -----------------------------------------------------------------

POSTCODE_KEY_SQL = f"""
SELECT line_no, postcode, {_KEY.format("postcode")} AS postcode_key FROM geo_postcodes
"""

GEO_DIMENSION_SQL = "WITH " + _GEO + """
SELECT postcode_key, first_line_no, lat, lon, lines FROM dim"""

GEOCODE_SQL = "WITH " + _PARSED + "," + _GEO + f"""
SELECT p."partition", p."offset", p.postcode, d.lat, d.lon
FROM parsed p LEFT JOIN dim d ON d.postcode_key = {_KEY.format("p.postcode")}
WHERE p.card_id IS NOT NULL"""

GEO_CONFLICTS_SQL = "WITH " + _GEO + f""",
firsts AS (SELECT * FROM dim WHERE lines >= 2)
SELECT f.postcode_key, f.lines, f.first_line_no,
       max({_km("f.lat", "f.lon", "g.lat", "g.lon")}) FILTER (
           WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL AND g.lat IS NOT NULL AND g.lon IS NOT NULL)
       AS max_shift_km
FROM firsts f LEFT JOIN geo_lines g ON g.postcode_key = f.postcode_key AND g.line_no > f.first_line_no
GROUP BY f.postcode_key, f.lines, f.first_line_no"""

UNKNOWN_POSTCODE_REPORT_SQL = "WITH " + _PARSED + "," + _GEO + f""",
missing AS (
    SELECT p.card_id, {_KEY.format("p.postcode")} AS postcode_key, d.postcode_key IS NOT NULL AS in_dim
    FROM parsed p LEFT JOIN dim d ON d.postcode_key = {_KEY.format("p.postcode")}
    WHERE p.card_id IS NOT NULL AND (d.lat IS NULL OR d.lon IS NULL)
)
SELECT postcode_key, count(*) AS records, count(DISTINCT card_id) AS cards,
       bool_or(in_dim) AND postcode_key IS NOT NULL AS in_geo
FROM missing GROUP BY postcode_key"""

# -- profiles ------------------------------------------------------------------

PROFILE_BUILD_SQL = "WITH " + _PROFILES + """
SELECT card_id, member_id, credit_score, ucl, postcode, last_txn_ts FROM profiles"""

UNSCORED_CARDS_SQL = """
SELECT c.card_id, c.member_id FROM card_member c
WHERE NOT EXISTS (SELECT 1 FROM member_score s WHERE s.member_id = c.member_id)
"""

PROFILE_DEFAULTS_SQL = "WITH " + _STORED + """
SELECT card_id, credit_score, ucl, last_postcode, last_txn_ts FROM stored"""

PROFILE_LOOKUP_SQL = "WITH " + _PARSED + "," + _PROFILES + """
SELECT p."partition", p."offset", p.card_id, pr.card_id IS NOT NULL AS has_profile,
       pr.member_id AS profile_member_id,
       CASE WHEN pr.card_id IS NOT NULL THEN coalesce(pr.credit_score, 0) END AS credit_score,
       CASE WHEN pr.card_id IS NOT NULL THEN coalesce(pr.ucl, 0.0) END AS ucl
FROM parsed p LEFT JOIN profiles pr ON pr.card_id = p.card_id
WHERE p.card_id IS NOT NULL"""

RULE_UNKNOWN_CARD_SQL = "WITH " + _PARSED + "," + _PROFILES + """
SELECT c."partition", c."offset", c.card_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM card_member m WHERE m.card_id = c.card_id)
            THEN 'no_card' ELSE 'unscored' END AS cause
FROM checked c LEFT JOIN profiles p ON p.card_id = c.card_id
WHERE c.reject_reason IS NULL AND p.card_id IS NULL"""

RULE_UCL_SQL = "WITH " + _PARSED + "," + _PROFILES + """
SELECT c."partition", c."offset", c.card_id, c.amount, coalesce(p.ucl, 0.0) AS ucl,
       c.amount > coalesce(p.ucl, 0.0) AS over_limit
FROM checked c JOIN profiles p ON p.card_id = c.card_id
WHERE c.reject_reason IS NULL"""

RULE_SCORE_SQL = "WITH " + _PARSED + "," + _PROFILES + """
SELECT c."partition", c."offset", c.card_id, coalesce(p.credit_score, 0) AS credit_score,
       coalesce(p.credit_score, 0) < 200 AS low_score
FROM checked c JOIN profiles p ON p.card_id = c.card_id
WHERE c.reject_reason IS NULL"""

KEYED_UPSERT_SQL = "WITH " + _STORED + "," + _PROFILES + """,
rebuilt AS (
    SELECT card_id, coalesce(credit_score, 0) AS credit_score, coalesce(ucl, 0.0) AS ucl,
           postcode AS last_postcode, CAST(NULL AS TIMESTAMP) AS last_txn_ts
    FROM profiles
)
SELECT card_id, credit_score, ucl, last_postcode, last_txn_ts, 'rebuilt' AS source FROM rebuilt
UNION ALL
SELECT s.card_id, s.credit_score, s.ucl, s.last_postcode, s.last_txn_ts, 'kept' AS source
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE r.card_id = s.card_id)"""

PROFILE_REFRESH_SQL = "WITH " + _STORED + "," + _PROFILES + """
SELECT p.card_id, coalesce(p.credit_score, 0) AS credit_score, coalesce(p.ucl, 0.0) AS ucl,
       s.last_postcode, s.last_txn_ts
FROM profiles p LEFT JOIN stored s ON s.card_id = p.card_id"""

DB_INGEST_SQL = """
SELECT member_id, score AS credit_score FROM member_score
"""

JDBC_KEYED_IMPORT_SQL = """
SELECT card_id, member_id, postcode, city, country, member_joined, card_issued
FROM card_member WHERE card_id IS NOT NULL
"""

# -- the screen ----------------------------------------------------------------

CLASSIFY_SQL = _CLASSIFY_BASE + """
SELECT "partition", "offset", card_id, member_id, amount, pos_id, postcode, txn_ts, status, reason
FROM verdicts"""

PREVIOUS_GENUINE_SQL = _CLASSIFY_BASE + """
SELECT "partition", "offset", card_id, p_partition AS prev_partition, p_offset AS prev_offset,
       CASE WHEN p_offset IS NOT NULL THEN p_postcode END AS prev_postcode,
       CASE WHEN p_offset IS NOT NULL THEN make_timestamp(CAST(p_ts * 1000000 AS BIGINT)) END AS prev_txn_ts
FROM verdicts WHERE pre IS NULL"""

RULE_SPEED_SQL = _CLASSIFY_BASE + f""",
compared AS (
    SELECT "partition", "offset", card_id, {_km("p_lat", "p_lon", "lat", "lon")} AS km,
           (epoch(txn_ts) - p_ts) / 3600.0 AS hours
    FROM verdicts
    WHERE pre IS NULL AND p_offset IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND p_lat IS NOT NULL AND p_lon IS NOT NULL
)
SELECT "partition", "offset", card_id, km, hours,
       CASE WHEN hours > 0 THEN km / hours ELSE CAST('Infinity' AS DOUBLE) END AS kmh,
       hours <= 0 OR (hours > 0 AND km / hours > 500) AS too_fast
FROM compared"""

CARD_STATE_SQL = _CLASSIFY_BASE + """
SELECT card_id, arg_max("partition", ("partition", "offset")) AS last_partition,
       arg_max("offset", ("partition", "offset")) AS last_offset,
       arg_max_null(postcode, ("partition", "offset")) AS last_postcode,
       arg_max(txn_ts, ("partition", "offset")) AS last_txn_ts
FROM verdicts WHERE status = 'genuine' GROUP BY card_id"""

LATE_EVENTS_SQL = _CLASSIFY_BASE + """
SELECT "partition", "offset", card_id, txn_ts, make_timestamp(CAST(p_ts * 1000000 AS BIGINT)) AS prev_txn_ts,
       CAST(p_ts - epoch(txn_ts) AS BIGINT) AS behind_seconds, status, reason
FROM verdicts WHERE pre IS NULL AND p_offset IS NOT NULL AND epoch(txn_ts) <= p_ts"""

LATEST_PER_CARD_SQL = _CLASSIFY_BASE + """
SELECT card_id, "partition", "offset", member_id, amount, pos_id, postcode, txn_ts, status, reason
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY "partition" DESC, "offset" DESC) AS r
      FROM verdicts) WHERE r = 1"""

FRAUD_SUMMARY_SQL = _CLASSIFY_BASE + """
SELECT status, reason, count(*) AS records, count(DISTINCT card_id) AS cards, sum(amount) AS amount_sum
FROM verdicts GROUP BY status, reason
UNION ALL
SELECT 'rejected' AS status, reject_reason AS reason, count(*) AS records, count(DISTINCT card_id) AS cards,
       CAST(NULL AS DOUBLE) AS amount_sum
FROM checked WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

# The four (min_score, max_kmh) settings of the sweep, one copy of the rows per setting.
_SWEEP_SETTINGS = [(150, 400.0), (200, 500.0), (250, 600.0), (300, 800.0)]


def _sweep_copy(min_score: int, max_kmh: float) -> str:
    return f"""
    SELECT {min_score} AS min_score, {max_kmh} AS max_kmh, c."partition", c."offset", c.card_id, c.postcode,
        CASE WHEN p.card_id IS NULL THEN 'unknown_card'
             WHEN c.amount > coalesce(p.ucl, 0) THEN 'ucl'
             WHEN coalesce(p.credit_score, 0) < {min_score} THEN 'score' END AS pre,
        d.lat, d.lon, epoch(c.txn_ts) AS ts
    FROM checked c
    LEFT JOIN profiles p ON p.card_id = c.card_id
    LEFT JOIN dim d ON d.postcode_key = {_KEY.format("c.postcode")}
    WHERE c.reject_reason IS NULL"""


_SWEEP = """
sweep_rows AS (""" + "\n    UNION ALL".join(_sweep_copy(m, k) for m, k in _SWEEP_SETTINGS) + """
)"""

RULE_THRESHOLD_SWEEP_SQL = ("WITH RECURSIVE " + _PARSED + "," + _GEO + "," + _PROFILES + "," + _SWEEP + ","
                            + _walk("sweep_rows", _TOPIC_ORDER, max_kmh="r.max_kmh",
                                    group="min_score, max_kmh, card_id") + """
SELECT CAST(min_score AS INTEGER) AS min_score, CAST(max_kmh AS DOUBLE) AS max_kmh, reason, count(*) AS records
FROM walk GROUP BY min_score, max_kmh, reason""")

_STREAM_BASE = ("WITH RECURSIVE " + _PARSED + "," + _GEO + "," + _STORED + "," + _screen_rows("stored") + f""",
starts AS (
    SELECT s.card_id, s.last_postcode AS s_pc, epoch(s.last_txn_ts) AS s_ts, d.lat AS s_lat, d.lon AS s_lon
    FROM stored s LEFT JOIN dim d ON d.postcode_key = {_KEY.format("s.last_postcode")}
    WHERE s.last_postcode IS NOT NULL AND s.last_txn_ts IS NOT NULL
),""" + _walk("screen_rows", _TOPIC_ORDER, start="starts")[1:] + """,
verdicts AS (
    SELECT s."partition", s."offset", s.card_id, s.member_id, s.amount, s.pos_id, s.postcode, s.txn_ts,
        CASE WHEN w.reason = 'ok' THEN 'genuine' ELSE 'fraud' END AS status, w.reason
    FROM walk w JOIN screen_rows s ON s."partition" = w."partition" AND s."offset" = w."offset"
)""")

STREAM_CLASSIFY_SQL = _STREAM_BASE + """
SELECT "partition", "offset", card_id, member_id, amount, pos_id, postcode, txn_ts, status, reason
FROM verdicts"""

PARTIAL_UPSERT_SQL = _STREAM_BASE + """,
updates AS (
    SELECT card_id, arg_max_null(postcode, ("partition", "offset")) AS last_postcode,
           arg_max(txn_ts, ("partition", "offset")) AS last_txn_ts
    FROM verdicts WHERE status = 'genuine' GROUP BY card_id
)
SELECT s.card_id, s.credit_score, s.ucl,
       CASE WHEN u.card_id IS NOT NULL THEN u.last_postcode ELSE s.last_postcode END AS last_postcode,
       CASE WHEN u.card_id IS NOT NULL THEN u.last_txn_ts ELSE s.last_txn_ts END AS last_txn_ts,
       u.card_id IS NOT NULL AS updated
FROM stored s LEFT JOIN updates u ON u.card_id = s.card_id"""

# -- history export ------------------------------------------------------------

_HISTORY = f"""
hist AS (
    SELECT *, {_time("transaction_dt")} AS txn_ts FROM txn_history
)"""

LOAD_COUNT_SQL = """
SELECT count(*) AS rows_read, count(DISTINCT card_id) AS distinct_cards,
       count(*) FILTER (WHERE card_id IS NULL) AS null_cards
FROM txn_history
"""

HISTORY_INGEST_SQL = "WITH " + _HISTORY + """
SELECT line_no, card_id, member_id, amount, pos_id, postcode, transaction_dt, txn_ts, status
FROM hist WHERE card_id IS NOT NULL"""

HISTORY_VALIDATE_SQL = "WITH " + _HISTORY + """,
judged AS (
    SELECT line_no,
        CASE WHEN card_id IS NULL THEN 'null_card'
             WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount'
             WHEN txn_ts IS NULL THEN 'bad_time'
             WHEN coalesce(lower(trim(status, ' ')) NOT IN ('genuine', 'fraud'), TRUE) THEN 'bad_status' END AS reason
    FROM hist
)
SELECT line_no, reason FROM judged WHERE reason IS NOT NULL"""

HISTORY_LATEST_PER_CARD_SQL = "WITH " + _HISTORY + """
SELECT card_id, line_no, member_id, amount, pos_id, postcode, transaction_dt, txn_ts, status
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY line_no DESC) AS r
      FROM hist WHERE card_id IS NOT NULL) WHERE r = 1"""

_PAIRS = "WITH " + _HISTORY + "," + _GEO + """,
readable AS (SELECT * FROM hist WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
pairs AS (
    SELECT line_no, card_id, postcode, txn_ts,
        lag(line_no) OVER w AS prev_line_no, lag(txn_ts) OVER w AS prev_txn_ts, lag(postcode) OVER w AS prev_postcode
    FROM readable WINDOW w AS (PARTITION BY card_id ORDER BY line_no)
)"""

TXN_ELAPSED_HOURS_SQL = _PAIRS + """
SELECT line_no, card_id, prev_line_no, (epoch(txn_ts) - epoch(prev_txn_ts)) / 3600.0 AS hours FROM pairs"""

TXN_SPEED_SQL = _PAIRS + f""",
located AS (
    SELECT p.*, a.lat, a.lon, b.lat AS prev_lat, b.lon AS prev_lon,
           (epoch(p.txn_ts) - epoch(p.prev_txn_ts)) / 3600.0 AS hours
    FROM pairs p
    JOIN dim a ON a.postcode_key = {_KEY.format("p.postcode")}
    JOIN dim b ON b.postcode_key = {_KEY.format("p.prev_postcode")}
    WHERE p.prev_line_no IS NOT NULL AND a.lat IS NOT NULL AND a.lon IS NOT NULL
      AND b.lat IS NOT NULL AND b.lon IS NOT NULL
)
SELECT line_no, card_id, {_km("prev_lat", "prev_lon", "lat", "lon")} AS km, hours,
       CASE WHEN hours > 0 THEN {_km("prev_lat", "prev_lon", "lat", "lon")} / hours
            ELSE CAST('Infinity' AS DOUBLE) END AS kmh
FROM located"""

TXN_DISTANCE_SQL = "WITH " + _GEO + f"""
SELECT h.line_no, h.card_id, {_km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
FROM txn_history h
JOIN card_member c ON c.card_id = h.card_id
JOIN dim a ON a.postcode_key = {_KEY.format("h.postcode")}
JOIN dim b ON b.postcode_key = {_KEY.format("c.postcode")}
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL"""

UCL_FROM_HISTORY_SQL = """
WITH eligible AS (
    SELECT card_id, line_no, amount FROM txn_history
    WHERE card_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
      AND lower(trim(status, ' ')) = 'genuine'
),
recent AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY line_no DESC) AS r FROM eligible)
    WHERE r <= 10
)
SELECT card_id, count(*) AS n_used, avg(amount) AS avg_amount,
       CASE WHEN count(*) >= 2 THEN stddev_samp(amount) END AS std_amount,
       avg(amount) + 3 * CASE WHEN count(*) >= 2 THEN stddev_samp(amount) END AS ucl
FROM recent GROUP BY card_id
"""

HISTORY_SCREEN_SQL = ("WITH RECURSIVE " + _HISTORY + "," + _GEO + "," + _PROFILES + f""",
hrows AS (
    SELECT h.line_no, h.card_id, h.postcode, h.txn_ts, lower(trim(h.status, ' ')) AS label,
        CASE WHEN p.card_id IS NULL THEN 'unknown_card'
             WHEN h.amount > coalesce(p.ucl, 0) THEN 'ucl'
             WHEN coalesce(p.credit_score, 0) < 200 THEN 'score' END AS pre,
        d.lat, d.lon, epoch(h.txn_ts) AS ts
    FROM hist h
    LEFT JOIN profiles p ON p.card_id = h.card_id
    LEFT JOIN dim d ON d.postcode_key = {_KEY.format("h.postcode")}
    WHERE h.card_id IS NOT NULL AND h.amount IS NOT NULL AND NOT isnan(h.amount) AND h.txn_ts IS NOT NULL
),""" + _walk("hrows", ["line_no"])[1:] + """
SELECT w.line_no, w.card_id, CASE WHEN w.reason = 'ok' THEN 'genuine' ELSE 'fraud' END AS status, w.reason,
       h.label, CASE WHEN h.label IN ('genuine', 'fraud')
                     THEN h.label = CASE WHEN w.reason = 'ok' THEN 'genuine' ELSE 'fraud' END END AS agrees
FROM walk w JOIN hrows h ON h.line_no = w.line_no""")

TRANSACTION_LOG_SQL = _CLASSIFY_BASE + "," + _HISTORY[1:] + """
SELECT 'h:' || CAST(line_no AS VARCHAR) AS record_id, 'history' AS source, card_id, member_id, amount, pos_id,
       postcode, txn_ts, status
FROM hist WHERE card_id IS NOT NULL
UNION ALL
SELECT 'm:' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR), 'topic', card_id, member_id,
       amount, pos_id, postcode, txn_ts, status
FROM verdicts"""


# -- monitoring ------------------------------------------------------------------

CARD_VELOCITY_REPORT_SQL = f"""
SELECT card_id, CAST(txn_ts AS DATE) AS day, count(*) AS records, sum(amount) AS amount_sum,
       avg(CAST(reason = 'unknown_card' AS INT)) AS unknown_card_share, avg(CAST(reason = 'ucl' AS INT)) AS ucl_share,
       avg(CAST(reason = 'score' AS INT)) AS score_share, avg(CAST(reason = 'time_order' AS INT)) AS time_order_share,
       avg(CAST(reason = 'speed' AS INT)) AS speed_share
FROM ({CLASSIFY_SQL}) GROUP BY card_id, day"""

MEMBER_TRAVEL_CONFLICTS_SQL = _CLASSIFY_BASE + f""",
used AS (
    SELECT v."partition", v."offset", v.card_id, v.txn_ts, v.lat, v.lon, c.member_id
    FROM verdicts v JOIN card_member c ON c.card_id = v.card_id WHERE v.status = 'genuine'
),
paired AS (
    SELECT a."partition", a."offset", max(struct_pack(t := b.txn_ts, p := b."partition", o := b."offset")) AS other
    FROM used a JOIN used b ON a.member_id = b.member_id AND a.card_id <> b.card_id
        AND (b.txn_ts, b."partition", b."offset") < (a.txn_ts, a."partition", a."offset")
    GROUP BY a."partition", a."offset"
)
SELECT a."partition", a."offset", a.member_id, a.card_id, b."partition" AS other_partition, b."offset" AS other_offset,
       b.card_id AS other_card_id, {_km("b.lat", "b.lon", "a.lat", "a.lon")} AS km,
       (epoch(a.txn_ts) - epoch(b.txn_ts)) / 3600.0 AS hours
FROM used a JOIN paired p ON p."partition" = a."partition" AND p."offset" = a."offset"
JOIN used b ON b."partition" = p.other.p AND b."offset" = p.other.o
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
  AND (a.lat <> b.lat OR a.lon <> b.lon) AND km > 500 * hours"""

_LABELLED = f"""
labelled AS (
    SELECT *, lower(trim(status, ' ')) AS label, {_KEY.format("postcode")} AS postcode_key FROM hist
    WHERE card_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND txn_ts IS NOT NULL
      AND lower(trim(status, ' ')) IN ('genuine', 'fraud')
)"""

COMMON_PURCHASE_POINTS_SQL = "WITH " + _HISTORY + "," + _LABELLED + """,
uses AS (
    SELECT g.postcode_key, g.card_id, max(CAST(EXISTS (
        SELECT 1 FROM labelled f WHERE f.card_id = g.card_id AND f.label = 'fraud' AND f.txn_ts > g.txn_ts
          AND f.txn_ts <= g.txn_ts + INTERVAL 720 HOURS) AS INT)) AS hit
    FROM labelled g WHERE g.label = 'genuine' AND g.postcode_key IS NOT NULL GROUP BY g.postcode_key, g.card_id
)
SELECT postcode_key, count(*) AS cards, CAST(sum(hit) AS BIGINT) AS hit_cards, avg(hit) AS hit_share
FROM uses GROUP BY postcode_key"""

_DERIVED_PROFILES = f"""
profiles AS (
    SELECT c.card_id, c.member_id, s.score AS credit_score, u.ucl, c.postcode
    FROM card_member c JOIN member_score s ON c.member_id = s.member_id
    LEFT JOIN ({UCL_FROM_HISTORY_SQL}) u ON u.card_id = c.card_id
)"""

UCL_BACKTEST_SQL = f"""
SELECT limits, label, count(*) AS records, count(*) FILTER (WHERE status = 'fraud') AS frauds,
       count(*) FILTER (WHERE reason = 'ucl') AS ucl_frauds, avg(CAST(status = 'fraud' AS INT)) AS fraud_rate
FROM (SELECT 'stored' AS limits, * FROM ({HISTORY_SCREEN_SQL})
      UNION ALL SELECT 'history', * FROM ({HISTORY_SCREEN_SQL.replace(_PROFILES, _DERIVED_PROFILES)}))
GROUP BY limits, label"""

HISTORY_SEED_PROFILES_SQL = "WITH " + _HISTORY + "," + _LABELLED + "," + _PROFILES + """,
seeds AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY line_no DESC) AS r
                   FROM labelled WHERE label = 'genuine') WHERE r = 1
)
SELECT p.card_id, p.member_id, p.credit_score, p.ucl,
       CASE WHEN s.card_id IS NULL THEN p.postcode ELSE s.postcode END AS last_postcode,
       s.txn_ts AS last_txn_ts, s.line_no AS seed_line_no
FROM profiles p LEFT JOIN seeds s ON s.card_id = p.card_id"""

FULL_SCREENING_RUN_SQL = _CLASSIFY_BASE + """,
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY "partition" DESC, "offset" DESC) AS r
                   FROM verdicts WHERE status = 'genuine') WHERE r = 1
)
SELECT p.card_id, p.credit_score, p.ucl, CASE WHEN l.card_id IS NULL THEN p.postcode ELSE l.postcode END AS last_postcode,
       l.txn_ts AS last_txn_ts
FROM profiles p LEFT JOIN latest l ON l.card_id = p.card_id"""
