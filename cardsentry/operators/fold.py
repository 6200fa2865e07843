"""The per-card travel fold: each verdict depends on the card's last genuine one.

Rules 4-8 of the screen compare a transaction with the card's last *genuine*
transaction, and only genuine verdicts move that reference. Each verdict
therefore depends on earlier verdicts of the same card, which no window
function (`lag`) can express. The fold judges each card's rows in arrival
order as whole arrays (see operators.travel) and carries the reference
(postcode, time, coordinates and the row's arrival key) from batch to batch.

Distribution
------------
Rows are grouped by card, so every card is an independent fold. A card with
at most `FoldSettings.hot_rows` rows is folded as one group: an explicit
repartition by card keeps its rows together, and `mapInArrow` streams them.

A hot card (one card may hold a large share of all rows) is cut into chunks
by arrival order: the last arrival column divided by `chunk_span`, so a chunk
never holds more than `chunk_span` rows. Chunks are folded in parallel, each
from an assumed incoming reference, and emit their outgoing reference. Then
each chunk's true incoming reference follows from the chunk before it, and
those that were folded from another one are folded again, until none is left.
Any genuine row resets the reference regardless of what came before, so the
outgoing reference of a chunk rarely depends on its incoming one and two
passes usually suffice. A reference from the far future passes through later
chunks unchanged, which their latest times tell without folding them. This is
the speculative technique for parallel finite-state machines
(Mytkowicz, Musuvathi and Schulte, ASPLOS 2014) applied to the fold.
Between passes the hot rows and the chunk states are checkpointed, which also
cuts their lineage.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import DEFAULT_FOLD, DEFAULT_RULES, FoldSettings, ScreenRules
from cardsentry.operators.joins import bounded_broadcast
from cardsentry.operators.rules import FRAUD, GENUINE, OK
from cardsentry.operators.travel import REASONS, follow
from cardsentry.session import cut_lineage, ship_by_value

ROW, END = "row", "end"
LOG = logging.getLogger(__name__)


def _state_schema_fields(prefix: str, order_fields: list[T.StructField]) -> list[T.StructField]:
    fields = [T.StructField(prefix + "exists", T.BooleanType())]
    fields += [T.StructField(prefix + f.name, f.dataType) for f in order_fields]
    fields += [T.StructField(prefix + "postcode", T.StringType()),
               T.StructField(prefix + "ts", T.LongType()),
               T.StructField(prefix + "lat", T.DoubleType()),
               T.StructField(prefix + "lon", T.DoubleType())]
    return fields


def _column(values: list, kind: str):
    if kind == "int":
        return pd.array(values, dtype="Int64")
    if kind == "float":
        return pd.array(values, dtype="Float64")
    if kind == "bool":
        return pd.array(values, dtype="boolean")
    return pd.Series(values, dtype=object)


class GroupFold:
    """Folds batches of rows that come sorted by group and arrival order.

    A group is one card (or one chunk of a hot card). Between batches only the
    last row's keys and its group's reference are kept, so memory stays at one
    batch however long a card's history is. Copies (equal group and arrival
    key) count once. References travel as rows of a table: whether there is
    one, its arrival key, postcode, time and coordinates.
    """

    def __init__(self, group_cols: list[str], order_cols: list[str], max_kmh: float, pre_reason: str = "pre_reason"):
        self.group_cols, self.order_cols = group_cols, order_cols
        self.max_kmh, self.pre_reason = max_kmh, pre_reason
        self.names = ["exists", *order_cols, "postcode", "ts", "lat", "lon"]
        self.last_row: list | None = None
        self.reference: pa.Table | None = None

    def _starts(self, batch: pa.RecordBatch, heads: np.ndarray) -> pa.Table:
        """What each group in the batch starts with."""
        first = batch.take(pa.array(heads))
        if "s_exists" in batch.schema.names:
            keys = [pc.if_else(first["s_has_ord"], first["s_" + c], pa.scalar(None, first["s_" + c].type)) for c in self.order_cols]
            return pa.table([first["s_exists"], *keys, *[first["s_" + c] for c in self.names[-4:]]], names=self.names)
        nothing = [pa.nulls(len(heads), batch.schema.field(c).type) for c in self.names[1:]]
        return pa.table([pa.array(np.zeros(len(heads), bool)), *nothing], names=self.names)

    def fold(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Table, pa.Table, np.ndarray]:
        """Judge a batch.

        Returns which rows count, the reasons of those rows, the references
        they met, the references that the batch's groups are left with, and the
        first row of each of these groups (-1 for one that began earlier).
        """
        keys = [batch[c].to_numpy() for c in self.group_cols]
        orders = [batch[c].to_numpy() for c in self.order_cols]
        last = self.last_row or [None] * (len(keys) + len(orders))
        changed = lambda columns, before: np.logical_or.reduce(
            [np.append(before[i] is None or c[0] != before[i], c[1:] != c[:-1]) for i, c in enumerate(columns)])
        new_group = changed(keys, last)
        counted = new_group | changed(orders, last[len(keys):])
        self.last_row = [c[-1] for c in (*keys, *orders)]

        heads = np.flatnonzero(new_group)
        starts = self._starts(batch, heads)
        if not new_group[0]:
            starts, heads = pa.concat_tables([self.reference, starts]), np.append(-1, heads)
        group = np.cumsum(new_group) - new_group[0]
        rows = pa.table([pa.array(np.ones(len(batch), bool)), *[batch[c] for c in self.names[1:]]], names=self.names)
        references = pa.concat_tables([starts, rows])

        # The rows that reach the check, in one line with what their groups start with.
        reach = counted & batch[self.pre_reason].is_null().to_numpy(zero_copy_only=False)
        checked = np.flatnonzero(reach)
        place = np.arange(len(checked)) + group[checked] + 1
        line = np.empty(len(checked) + len(heads), np.int64)
        opens = np.ones(len(line), bool)
        opens[place] = False
        line[place], line[opens] = checked + len(heads), np.arange(len(heads))
        number = lambda name: references[name].to_numpy()[line]
        ts, lat, lon = pc.fill_null(references["ts"], 0).to_numpy()[line], number("lat").astype(float), number("lon").astype(float)
        lat[references["ts"].is_null().to_numpy()[line]] = np.nan
        codes, against = follow(ts, lat, lon, opens, self.max_kmh)

        # The last genuine row up to each one is what its group is left with there.
        genuine = np.maximum.accumulate(np.where(codes == 0, np.arange(len(line)), 0))
        left = references.take(pa.array(line[genuine[np.append(np.flatnonzero(opens)[1:], len(line)) - 1]]))
        self.reference = left.slice(len(left) - 1)
        code = np.zeros(len(batch), np.int64)
        code[checked] = codes[place]
        met = np.full(len(batch), -1)
        met[checked] = line[against[place]]
        met = met[counted]
        reasons = pc.coalesce(batch[self.pre_reason], pa.array(REASONS).take(pa.array(code))).filter(pa.array(counted))
        return counted, reasons, references.take(pa.array(met, mask=met < 0)), left, heads


def fold_partitions(batches: Iterator[pa.RecordBatch], order_cols: list[str], group_cols: list[str], max_kmh: float,
                    names: list[str], with_ends: bool, newest_only: bool = False) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows: one output row for each distinct input row (kind 'row').

    with_ends: also one row of kind 'end' for each group, with the reference
    it leaves. newest_only: of the rows of one group in one batch, only the
    last to arrive.
    """
    fold = GroupFold(group_cols, order_cols, max_kmh)
    references = ["prev_" + name for name in fold.names]
    pending: pa.Table | None = None

    def ends(groups: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in groups.to_batches():
            columns = [batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        if not len(batch):
            continue
        counted, reasons, met, left, heads = fold.fold(batch)
        kept = batch.filter(pa.array(counted))
        status = pc.if_else(pc.equal(reasons, OK), GENUINE, FRAUD)
        columns = {"kind": pa.array([ROW]).take(pa.array(np.zeros(len(kept), np.int64))), "status": status, "reason": reasons}
        columns |= {name: met[name[5:]].combine_chunks() for name in references}
        columns["prev_exists"] = pc.fill_null(columns["prev_exists"], False)
        columns = {name: kept[name] for name in kept.schema.names} | columns
        judged = pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)
        if newest_only and len(judged):
            groups = [judged[c].to_numpy() for c in group_cols]
            judged = judged.filter(pa.array(np.append(np.logical_or.reduce([g[1:] != g[:-1] for g in groups]), True)))
        yield judged
        if with_ends:
            keys = batch.select(group_cols).take(pa.array(np.maximum(heads, 0)))
            groups = pa.table([*keys.columns, pa.array([END] * len(keys)), *left.columns],
                              names=[*group_cols, "kind", *references])
            if pending is not None and heads[0] >= 0:
                yield from ends(pending, judged.schema)
            yield from ends(groups.slice(0, len(groups) - 1), judged.schema)
            pending = groups.slice(len(groups) - 1)
    if pending is not None:
        yield from ends(pending, judged.schema)


def count_reasons(batches: Iterator[pa.RecordBatch], order_cols: list[str], speeds: list[float]) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows under several speed limits at once and count the reasons found under each.

    A batch is read once. Every setting has its own fold, and so its own
    reference for each card, and its own column `pre_reason_<setting>`.
    """
    folds = [GroupFold(["card_id"], order_cols, limit, f"pre_reason_{i}") for i, limit in enumerate(speeds)]
    counts: Counter = Counter()
    for batch in batches:
        for setting, fold in enumerate(folds if len(batch) else []):
            for found in fold.fold(batch)[1].value_counts().to_pylist():
                counts[setting, found["values"]] += found["counts"]
    settings, reasons = [k[0] for k in counts], [k[1] for k in counts]
    yield pa.RecordBatch.from_arrays([pa.array(settings, pa.int32()), pa.array(reasons, pa.string()),
                                      pa.array(counts.values(), pa.int64())], names=["setting", "reason", "records"])


class PerCardFold:
    """Runs the fold over a DataFrame of screenable rows.

    Input columns: card_id (not null), the arrival-order columns (whole
    numbers), pre_reason (fraud reason from the stateless rules, or null),
    postcode, lat, lon (coordinates of the row's own postcode, null when
    unknown), ts (epoch seconds, not null) and any `carry` columns, which pass
    through unchanged.

    Output: one row per distinct (card_id, arrival key), kind 'row', with
    status, reason and the reference it was compared with (prev_exists,
    prev_<order>, prev_postcode, prev_ts, prev_lat, prev_lon; null where a
    stateless rule decided) plus the carry columns.

    newest_only: rows that are followed by a later one of their card may be
    left out, for a caller that wants each card's last row. All are judged.
    """

    STATE_COLS = ["s_exists", "s_has_ord", "s_postcode", "s_ts", "s_lat", "s_lon"]

    def __init__(self, order_cols: list[str], rules: ScreenRules = DEFAULT_RULES,
                 settings: FoldSettings = DEFAULT_FOLD, carry: list[str] | None = None, newest_only: bool = False):
        self.order_cols = list(order_cols)
        self.rules = rules
        self.settings = settings
        self.carry = list(carry or [])
        self.newest_only = newest_only
        self._rows = 0

    def _partitions(self, df: DataFrame) -> int:
        """Fold tasks: spark.sql.shuffle.partitions, but at least one per core and one per `task_rows` counted rows."""
        spark = df.sparkSession
        return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism,
                   self._rows // self.settings.task_rows + 1)

    def _schema(self, rows: DataFrame, chunk_cols: list[str], carry: list[str]) -> T.StructType:
        fields = {f.name: f for f in rows.schema.fields}
        order_fields = [fields[c] for c in self.order_cols]
        out = [T.StructField("card_id", T.LongType())]
        out += [T.StructField(c, T.LongType()) for c in chunk_cols]
        out += [T.StructField(f.name, f.dataType) for f in order_fields]
        out += [T.StructField("kind", T.StringType()), T.StructField("status", T.StringType()),
                T.StructField("reason", T.StringType())]
        out += _state_schema_fields("prev_", order_fields)
        out += [T.StructField(c, fields[c].dataType) for c in carry]
        return T.StructType(out)

    # -- entry point --------------------------------------------------------
    def hot_cards(self, rows: DataFrame) -> DataFrame | None:
        """Cards with more than `hot_rows` rows, or None when there are none.

        The count aggregates map-side, so even a card holding a third of all
        rows costs one partial count per task. The result has at most
        rows / hot_rows entries; it is kept in memory (not on the driver), as
        it is joined more than once. The number of all rows sets that of tasks.
        """
        counts = rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("_n"))
        is_hot = F.col("_n") > self.settings.hot_rows
        n_rows, n_hot = counts.agg(F.sum("_n"), F.count_if(is_hot)).first()
        self._rows = n_rows or 0
        if n_hot == 0:
            return None
        hot = counts.where(is_hot).select("card_id", F.lit(True).alias("_hot")).persist()
        return F.broadcast(hot) if n_hot <= self.settings.max_broadcast_rows else hot

    def run(self, rows: DataFrame, initial: DataFrame | None = None, enrich=None,
            hot_source: DataFrame | None = None) -> DataFrame:
        """Fold all cards.

        `initial` optionally gives card_id, s_exists, s_postcode, s_ts, s_lat,
        s_lon to start each card from (no arrival key: it predates the input).
        `enrich(df, hot)` adds per-row columns (profile, coordinates) after the
        rows are partitioned by card; for the rows of hot cards it receives the
        DataFrame of hot card ids (card_id, a few rows) instead of None, and
        must then use broadcast joins only.
        `hot_source`, when given, is a cheaper DataFrame with a card_id column
        whose per-card counts stand in for the rows' own when finding hot
        cards (say, the topic's message keys, which need no JSON parse).
        Which cards count as hot never changes the result, only the plan.
        """
        enrich = enrich or (lambda df, hot_ids: df)
        self._order_types = {c: rows.schema[c].dataType for c in self.order_cols}
        hot = self.hot_cards(rows if hot_source is None else hot_source)
        if hot is None:
            return self._fold_whole(rows, initial, enrich)
        tagged = rows.join(hot, "card_id", "left")
        cold = tagged.where(F.col("_hot").isNull()).drop("_hot")
        warm = tagged.where(F.col("_hot")).drop("_hot")
        hot_ids = hot.select("card_id")
        folded = self._fold_whole(cold, initial, enrich).unionByName(
            self._fold_chunked(warm, initial, enrich, hot_ids))
        return folded

    def count(self, rows: DataFrame, settings: list[ScreenRules], enrich, hot_source: DataFrame | None = None) -> DataFrame:
        """Number of rows by setting (its place in the list) and reason, after one shuffle by card for all settings.

        `enrich` is as in `run`, and adds a column `pre_reason_<setting>` for
        each setting. Hot cards are stored once and folded in chunks for each setting.
        """
        self._order_types = {c: rows.schema[c].dataType for c in self.order_cols}
        hot = self.hot_cards(rows if hot_source is None else hot_source)
        cold = rows if hot is None else rows.join(hot, "card_id", "left_anti")
        speeds, order_cols = [float(rules.max_kmh) for rules in settings], self.order_cols
        wanted = ["card_id", *order_cols, "postcode", "lat", "lon", "ts", *[f"pre_reason_{i}" for i in range(len(settings))]]
        placed = enrich(cold.repartition(self._partitions(cold), "card_id"), None).select(*wanted)
        ship_by_value()
        counts = placed.sortWithinPartitions("card_id", *order_cols).mapInArrow(
            lambda batches: count_reasons(batches, order_cols, speeds), "setting int, reason string, records bigint")
        if hot is not None:
            warm = cut_lineage(rows.join(hot.select("card_id"), "card_id", "left_semi"), "hot-sweep")
            for i, rules in enumerate(settings):
                fold = PerCardFold(order_cols, rules, self.settings)
                fold._order_types, fold._rows = self._order_types, self._rows
                chunks = fold._fold_chunked(warm, None, lambda df, ids, i=i: enrich(df, ids).withColumn(
                    "pre_reason", F.col(f"pre_reason_{i}")), hot.select("card_id"))
                judged = chunks.where(F.col("kind") == ROW).groupBy("reason").agg(F.count("*").alias("records"))
                counts = counts.unionByName(judged.select(F.lit(i).alias("setting"), "reason", "records"))
        return counts.groupBy("setting", "reason").agg(F.sum("records").alias("records"))

    def _empty_state(self, df: DataFrame) -> DataFrame:
        types = self._order_types
        return df.select(
            "*", F.lit(False).alias("s_exists"), F.lit(False).alias("s_has_ord"),
            *[F.lit(0).cast(types[c]).alias("s_" + c) for c in self.order_cols],
            F.lit(None).cast("string").alias("s_postcode"), F.lit(None).cast("bigint").alias("s_ts"),
            F.lit(None).cast("double").alias("s_lat"), F.lit(None).cast("double").alias("s_lon"))

    def _with_initial(self, rows: DataFrame, initial: DataFrame | None) -> DataFrame:
        if initial is None:
            # Without a starting state the fold needs no state columns at all.
            return rows
        types = self._order_types
        start = initial.select("card_id", F.col("s_exists").alias("_s_exists"), "s_postcode", "s_ts",
                               "s_lat", "s_lon")
        joined = rows.join(start, "card_id", "left")
        return joined.select(
            *rows.columns, F.coalesce("_s_exists", F.lit(False)).alias("s_exists"),
            F.lit(False).alias("s_has_ord"), *[F.lit(0).cast(types[c]).alias("s_" + c) for c in self.order_cols],
            "s_postcode", "s_ts", "s_lat", "s_lon")

    def _map(self, rows: DataFrame, group_cols: list[str], with_ends: bool = False) -> DataFrame:
        """Sort each partition by group and arrival order, then stream the fold."""
        schema = self._schema(rows, group_cols[1:], self.carry)
        order_cols, max_kmh, newest_only = self.order_cols, float(self.rules.max_kmh), self.newest_only
        state = ["s_exists", "s_has_ord", *["s_" + c for c in order_cols], "s_postcode", "s_ts", "s_lat", "s_lon"]
        state = state if "s_exists" in rows.columns else []
        wanted = list(dict.fromkeys([
            *group_cols, *order_cols, "pre_reason", "postcode", "lat", "lon", "ts", *state, *self.carry]))
        ship_by_value()

        def fold(batches):
            return fold_partitions(batches, order_cols, group_cols, max_kmh, schema.names, with_ends, newest_only)

        ordered = rows.select(*wanted).sortWithinPartitions(*group_cols, *order_cols)
        return ordered.mapInArrow(fold, schema)

    def _fold_whole(self, rows: DataFrame, initial: DataFrame | None, enrich) -> DataFrame:
        # An explicit repartition by card: adaptive execution neither coalesces
        # it into too few Python tasks nor splits a card across tasks.
        placed = rows.repartition(self._partitions(rows), "card_id")
        prepared = enrich(placed, None)
        return self._map(self._with_initial(prepared, initial), ["card_id"])

    # -- hot cards ----------------------------------------------------------
    def _chunk_cols(self) -> list[str]:
        return [f"_chunk{i}" for i in range(len(self.order_cols))]

    def _fold_chunked(self, rows: DataFrame, initial: DataFrame | None, enrich, hot_ids: DataFrame) -> DataFrame:
        chunk_cols = self._chunk_cols()
        keys = ["card_id", *chunk_cols]
        last = self.order_cols[-1]
        chunked = rows
        for c, name in zip(self.order_cols[:-1], chunk_cols[:-1]):
            chunked = chunked.withColumn(name, F.col(c).cast("bigint"))
        chunked = chunked.withColumn(
            chunk_cols[-1], F.floor(F.col(last) / F.lit(self.settings.chunk_span)).cast("bigint"))
        # One shuffle spreads the chunks over tasks; the checkpoint keeps the
        # enriched, sorted rows for every pass without recomputing them.
        placed = chunked.repartition(self._partitions(rows), *keys)
        prepared = enrich(placed, hot_ids)
        prepared = cut_lineage(prepared.sortWithinPartitions(*keys, *self.order_cols), "hot-rows")

        reaches = F.col("pre_reason").isNull()
        order = Window.partitionBy("card_id").orderBy(*chunk_cols)
        chunks = prepared.groupBy(*keys).agg(
            F.max(F.when(reaches, F.col("ts"))).alias("latest"),
            F.count_if(reaches & (F.col("lat").isNull() | F.col("lon").isNull())).alias("unlocated"))
        chunks = chunks.withColumn("_idx", F.row_number().over(order))
        state = ["s_exists", "s_has_ord", *["s_" + c for c in self.order_cols], "s_postcode", "s_ts", "s_lat", "s_lon"]
        facts = [*keys, "_idx", "latest", "unlocated"]
        known = self._empty_state(chunks.where("_idx > 1")).unionByName(
            self._with_initial(chunks.where("_idx = 1"), initial) if initial is not None
            else self._empty_state(chunks.where("_idx = 1")))
        known = cut_lineage(known.select(*facts, *state), "hot-states")

        # Each pass folds only the chunks whose incoming reference was wrong so far.
        due, parts = known, []
        while True:
            side = bounded_broadcast(due.select(*keys, *state), self.settings.max_broadcast_rows)
            placed_rows = prepared.join(side, keys).repartition(self._partitions(rows), *keys)
            parts.append(cut_lineage(self._map(placed_rows, keys, with_ends=True), "hot-folded"))
            ends = parts[-1].where(F.col("kind") == END).select(
                *keys, F.col("prev_exists").alias("o_exists"), F.col("prev_" + last).isNotNull().alias("o_has_ord"),
                *[F.coalesce(F.col("prev_" + c), F.lit(0)).alias("o_" + c) for c in self.order_cols],
                *[F.col("prev_" + c).alias("o_" + c) for c in ("postcode", "ts", "lat", "lon")])
            if len(parts) == 1:
                linked = known.join(ends, keys).withColumn("_pass", F.lit(1))
            else:
                old = linked.join(due.select(*keys), keys, "left_anti")
                linked = old.unionByName(due.select(*facts, *state).join(ends, keys).withColumn("_pass", F.lit(len(parts))))
            linked = cut_lineage(linked, "hot-links")
            columns = [*facts, *state]
            due = cut_lineage(linked.groupBy("card_id").applyInPandas(
                _wrong_starts(state, columns), linked.select(*columns).schema), "hot-due")
            if due.isEmpty():
                break
        LOG.info("hot-card fold took %d passes", len(parts))
        last_pass = cut_lineage(linked.select(*keys, "_pass"), "hot-passes")
        folded = [part.join(bounded_broadcast(last_pass.where(F.col("_pass") == n), self.settings.max_broadcast_rows), keys)
                  .drop("_pass") for n, part in enumerate(parts, 1)]
        return reduce(DataFrame.unionByName, folded).drop(*chunk_cols)


def _wrong_starts(state: list[str], columns: list[str]):
    """For one card's chunks: those that were folded from another reference than they should have been.

    Follows the references from chunk to chunk. Where a chunk must be folded
    again, its outcome is known beforehand if no row of it can become the
    reference: none reaches the travel check, or all have a place and none is
    later than the incoming reference. Else its last outcome is the best guess.
    """

    def follow(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("_idx")
        plain = lambda rows: [tuple(None if v is None or v != v else v for v in row) for row in rows.itertuples(index=False)]
        used, out = plain(chunks[state]), plain(chunks[["o_" + c[2:] for c in state]])
        latest, unlocated = chunks["latest"].tolist(), chunks["unlocated"].tolist()
        due, incoming = {}, used[0]
        for i, start in enumerate(used):
            if incoming == start:
                incoming = out[i]
                continue
            due[i] = incoming
            none_reaches = latest[i] is None or latest[i] != latest[i]
            compared = incoming[0] and None not in incoming[-4:] and not unlocated[i]
            if not (none_reaches or compared and latest[i] <= incoming[-3]):
                incoming = out[i]
        again = chunks.iloc[list(due)].copy()
        kinds = dict.fromkeys(state, "int") | {"s_exists": "bool", "s_has_ord": "bool", "s_postcode": "str",
                                               "s_lat": "float", "s_lon": "float"}
        for k, c in enumerate(state):
            values = _column([start[k] for start in due.values()], kinds[c])
            again[c] = pd.Series(values).set_axis(again.index)
        return again[columns]

    return follow
