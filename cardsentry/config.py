"""Thresholds of the screen and tuning knobs of the per-card fold."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScreenRules:
    """Rule thresholds.

    min_score: a credit score strictly below this is fraud (200 passes).
    max_kmh: a travel speed strictly above this is fraud (500 passes).
    """

    min_score: int = 200
    max_kmh: float = 500.0


@dataclass(frozen=True)
class FoldSettings:
    """How the sequential per-card fold is spread over the cluster.

    hot_rows: a card with more screenable rows than this is folded in
        independent chunks instead of one task (see operators.fold).
    chunk_span: width of a chunk in the last arrival-order column (offsets
        for a topic, line numbers for an export); a chunk never holds more
        than this many rows.
    task_rows: rows that one task folds, about; a larger input gets more
        tasks, so that a task's memory does not grow with it.
    max_broadcast_rows: a side table is broadcast only when its counted
        row number is at most this; otherwise a shuffle join is used.
    """

    hot_rows: int = 2_000_000
    chunk_span: int = 1_000_000
    task_rows: int = 250_000
    max_broadcast_rows: int = 2_000_000


DEFAULT_RULES = ScreenRules()
DEFAULT_FOLD = FoldSettings()
