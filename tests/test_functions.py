"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import model
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.functions.cells import cell_double, cell_int, cell_text, cell_time
from cardsentry.functions.geo import KM_PER_DEGREE, great_circle_km, great_circle_km_np
from cardsentry.functions.postcode import postcode_key
from cardsentry.functions.timeparse import day_first_ts

postcodes = st.one_of(st.none(), st.from_regex(r"^ {0,2}0{0,3}[0-9]{0,5} {0,2}$", fullmatch=True))
times = st.one_of(
    st.none(),
    st.builds(lambda d, m, y, h, mi, s, pad: (f"{d:02d}" if pad else str(d)) + f"-{m}-{y} {h}:{mi:02d}:{s:02d}",
              st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.sampled_from(["N/A", "", "2017/03/04 10:00", "31-02-2017 10:00:00", "1-1-2017  1:1:1", "01-01-20170 1:1:1",
                     "29-02-2016 23:59:59", "29-02-2017 23:59:59", "None"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(postcodes, min_size=1, max_size=30))
def test_postcode_key_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r.k for r in df.select(postcode_key("p").alias("k")).collect()]
    for v, k in zip(values, got):
        assert k == model.key(v)
        if k is not None:
            assert not k.startswith("0") and not k.startswith(" ")


@settings(max_examples=25, deadline=None)
@given(st.lists(times, min_size=1, max_size=30))
def test_day_first_times(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(day_first_ts("t").alias("ts")).collect()]
    for v, g in zip(values, got):
        want = model.parse_time(v)
        if want is None:
            assert g is None, v
        else:
            assert g is not None and g.replace(tzinfo=timezone.utc) == want, v


def test_day_first_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("11-03-2018 02:30:00",)], "t string")
        secs = df.select(F.unix_seconds(day_first_ts("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert secs == int(datetime(2018, 3, 11, 2, 30, tzinfo=timezone.utc).timestamp())


def test_cells_read_with_defaults(spark):
    cells = [("532",), (" 200 ",), ("None",), ("",), (None,), ("5.5",), ("abc",), ("-7",)]
    df = spark.createDataFrame(cells, "c string")
    got = df.select(cell_int("c").alias("i"), cell_double("c").alias("d"), cell_text("c").alias("t"),
                    cell_time("c").alias("ts")).collect()
    for (c,), r in zip(cells, got):
        assert r.i == model.cell_int(c)
        assert r.d == model.cell_double(c)
        assert r.t == model.cell_text(c)
        assert r.ts is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.floats(-89, 89), st.floats(-179, 179), st.floats(-89, 89), st.floats(-179, 179)),
                min_size=1, max_size=20))
def test_distance_expression_matches_python(spark, pairs):
    pairs = pairs + [(p[0], p[1], p[0], p[1]) for p in pairs]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km("a", "b", "c", "d").alias("km")).collect()]
    for (a, b, c, d), g in zip(pairs, got):
        want = great_circle_km_np(a, b, c, d)
        assert math.isclose(g, want, rel_tol=1e-9, abs_tol=1e-6)
        if (a, b) == (c, d):
            assert g == 0.0


def test_one_degree_of_arc():
    assert math.isclose(KM_PER_DEGREE, 111.18957696, rel_tol=1e-12)
    assert math.isclose(great_circle_km_np(40, -74, 41, -74), 111.18957696, rel_tol=1e-9)
