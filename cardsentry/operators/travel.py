"""The travel check over whole arrays: each row against the last genuine one before it."""

from __future__ import annotations

import numpy as np

from cardsentry.functions.geo import great_circle_km_np
from cardsentry.operators.rules import OK, SPEED, TIME_ORDER

#: What the check can say of a row; its codes are places in this list.
REASONS = [OK, TIME_ORDER, SPEED]
FIRST_LOOK = 4  # rows compared at once after a fraud, more with every further look


def compare(ts: np.ndarray, lat: np.ndarray, lon: np.ndarray, before, after, max_kmh: float) -> np.ndarray:
    """Codes of the rows `after`, each compared with the row `before` it; a place that is not known says nothing."""
    seconds = ts[after] - ts[before]
    km = great_circle_km_np(lat[before], lon[before], lat[after], lon[after])
    with np.errstate(divide="ignore", invalid="ignore"):
        fast = km / (seconds / 3600.0) > max_kmh
    return np.where(np.isnan(km), 0, np.where(seconds <= 0, 1, np.where(fast, 2, 0)))


def follow(ts: np.ndarray, lat: np.ndarray, lon: np.ndarray, opens: np.ndarray, max_kmh: float) -> tuple[np.ndarray, np.ndarray]:
    """Judge rows in order, each against the last genuine row before it in its group.

    The first row of every group, marked in `opens`, is the reference that the
    group starts with and is not judged; where there is none, its place is NaN.
    Returns each row's code and the row it was compared with.

    All rows are first judged against the row just before them, which is right
    wherever that row is genuine. Only what follows a fraud is then looked at
    again: rows are compared with the last genuine one until another is found.
    """
    size = len(ts)
    against, codes = np.arange(size) - 1, np.zeros(size, np.int64)
    judged = np.flatnonzero(~opens)
    codes[judged] = compare(ts, lat, lon, judged - 1, judged, max_kmh)
    frauds = np.flatnonzero(codes)
    ends = np.append(np.flatnonzero(opens), size)
    ends = ends[np.searchsorted(ends, frauds, side="right")]
    nth = 0
    while nth < len(frauds):
        genuine, at, end, look = frauds[nth] - 1, frauds[nth] + 1, ends[nth], FIRST_LOOK
        while at < end:
            rows = np.arange(at, min(at + look, end))
            found = compare(ts, lat, lon, genuine, rows, max_kmh)
            until = int((found == 0).argmax()) + 1 if not found.all() else len(rows)
            codes[at:at + until], against[at:at + until] = found[:until], genuine
            at += until
            if not codes[at - 1]:
                break
            look *= 4
        nth = int(np.searchsorted(frauds, at))
    return codes, against
