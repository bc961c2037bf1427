"""Per-card history features: gaps, rolling frames, lifetime and trailing counts.

A card's rows are ordered by (time, transaction_id). Every feature here is a
window function over that order, computed in one pass over partitions
(card, slice) -- see :mod:`txrisk.operators.skew`:

* "previous n rows" frames: each slice of a hot card also receives the last
  ``k`` rows before it as read-only context rows, so ROWS frames that reach
  back across a slice boundary stay exact;
* lifetime running counts (RANGE frames from the first row): a running count
  inside the slice plus a carried total from the card's earlier slices;
* trailing time windows (t - h, t]: a difference of cumulative counts,
  C(t) - C(t - h), where C(t - h) is looked up by probe rows placed in the
  slice that holds t - h. No slice ever needs more than its own rows plus the
  bounded context.

Inputs hold one row per transaction, or identical copies that the history
pass removes inside its single shuffle (``dedupe``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.skew import SLICE, SliceSpec, assign_slices

CTX = "_ctx"
GAP_SENTINEL = 999999


def _order(spec: SliceSpec) -> list[Column]:
    return [F.col(spec.time).asc(), F.col(spec.tiebreak).asc()]


def history_window(spec: SliceSpec):
    return Window.partitionBy(spec.key, SLICE).orderBy(*_order(spec))


def with_context(df: DataFrame, spec: SliceSpec, k: int, dedupe: bool = False) -> DataFrame:
    """Rows of ``df`` (``_ctx`` false) plus, for each slice of a hot key, the
    key's last ``k`` rows before that slice (``_ctx`` true), hash-partitioned
    by (key, slice).

    ``df`` must carry ``_slice``. Tail rows are found with a rank <= k filter,
    which Spark limits per group before the shuffle. With ``dedupe``, rows
    with equal (key, tiebreak) are copies: they are removed inside the
    (key, slice) partitioning, so the input is shuffled only once.
    """
    cols = df.columns
    hot = df.filter(F.col(SLICE) > 0)
    by_slice_desc = Window.partitionBy(spec.key, SLICE).orderBy(
        F.col(spec.time).desc(), F.col(spec.tiebreak).desc())
    tails = hot.withColumn("_r", F.dense_rank().over(by_slice_desc)).filter(F.col("_r") <= k)
    if dedupe:
        tails = tails.dropDuplicates([spec.key, SLICE, spec.tiebreak])
    # Position of each tail row among all of the key's tail rows (bounded: k per slice).
    tails = tails.withColumn(
        "_idx", F.row_number().over(Window.partitionBy(spec.key).orderBy(SLICE, *_order(spec))))
    last = tails.groupBy(spec.key, SLICE).agg(F.max("_idx").alias("_last"))
    last = last.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(spec.key).orderBy(SLICE)))
    wanted = last.filter(F.col("_prev_last").isNotNull()).select(
        spec.key, SLICE,
        F.explode(F.sequence(F.greatest(F.col("_prev_last") - F.lit(k - 1), F.lit(1)),
                             F.col("_prev_last"))).alias("_idx"))
    ctx = wanted.join(tails.drop(SLICE, "_r"), [spec.key, "_idx"], "inner")
    ctx = ctx.select(*cols).withColumn(CTX, F.lit(True))
    rows = df.withColumn(CTX, F.lit(False)).unionByName(ctx).repartition(spec.key, SLICE)
    if dedupe:
        rows = rows.dropDuplicates([spec.key, SLICE, spec.tiebreak, CTX])
    return rows


def _carried_totals(rows: DataFrame, spec: SliceSpec, names: list[str]) -> DataFrame:
    """Per (key, slice > 0): totals of ``names`` over the key's earlier slices."""
    per_slice = (rows.filter((F.col(SLICE) > 0) & ~F.col(CTX))
                 .groupBy(spec.key, SLICE)
                 .agg(*[F.sum(n).alias(n) for n in names]))
    before = Window.partitionBy(spec.key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return per_slice.select(
        spec.key, SLICE,
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_off_{n}") for n in names])


def _zscore(amount: Column, mean: Column, std: Column) -> Column:
    return F.when(std > 0, (amount - mean) / std).otherwise(F.lit(0.0))


def per_card_history(
    df: DataFrame,
    spec: SliceSpec = SliceSpec(),
    *,
    amount: str = "amount",
    short_gap_hours: tuple[int, ...] = (),
    recent_short_gap_rows: int | None = None,
    profile_rows: int | None = None,
    lookbacks: tuple[int, ...] = (),
    percentile_rows: int | None = None,
    sentinel: int = GAP_SENTINEL,
    dedupe: bool = False,
) -> DataFrame:
    """Add history features to the transactions in ``df``.

    ``df`` holds one row per transaction, or, with ``dedupe``, may hold
    identical copies (equal key and tiebreak), which then count once; the
    copies are removed within the single shuffle by (key, slice).

    Always adds ``prev_trans_time`` and ``time_since_last_trans`` (``sentinel``
    on a card's first row). Optional groups:

    * ``short_gap_hours``: ``trans_in_last_{h}h`` = lifetime count of the
      card's rows up to this time (ties included) whose gap is <= h hours;
    * ``recent_short_gap_rows`` (n): ``trans_in_last_hour`` = how many of the
      previous n rows had a gap < 3600 s; null on the first row;
    * ``profile_rows`` (n): ``rolling_mean_amount``, ``rolling_std_amount``,
      ``rolling_count_trans``, ``amount_zscore`` over the previous n rows;
    * ``lookbacks``: ``mean_/std_/max_amount_last_{n}`` and ``amount_zscore_{n}``;
    * ``percentile_rows`` (n): ``p50_`` and ``p95_amount_last_{n}`` by linear
      interpolation over the previous n non-null amounts.
    """
    cols = df.columns
    frames = [1, *lookbacks]
    if profile_rows:
        frames.append(profile_rows)
    if percentile_rows:
        frames.append(percentile_rows)
    if recent_short_gap_rows:
        frames.append(recent_short_gap_rows + 1)
    k = max(frames) + 1

    sliced = assign_slices(df, spec)
    rows = with_context(sliced, spec, k, dedupe)
    w = history_window(spec)
    t = F.col(spec.time)
    a = F.col(amount)

    prev = F.lag(t).over(w)
    rows = rows.withColumns({
        "prev_trans_time": prev,
        "time_since_last_trans": F.coalesce(t - prev, F.lit(sentinel)).cast("long"),
    })

    def frame(n: int):
        return w.rowsBetween(-n, -1)

    new: dict[str, Column] = {}
    if recent_short_gap_rows:
        short = F.when(F.col("time_since_last_trans") < 3600, 1).otherwise(0)
        new["trans_in_last_hour"] = F.sum(short).over(frame(recent_short_gap_rows)).cast("long")
    if profile_rows:
        f = frame(profile_rows)
        mean, std = F.avg(a).over(f), F.stddev_samp(a).over(f)
        new["rolling_mean_amount"] = mean
        new["rolling_std_amount"] = std
        new["rolling_count_trans"] = F.count(F.lit(1)).over(f).cast("long")
        new["amount_zscore"] = _zscore(a, mean, std)
    for n in lookbacks:
        f = frame(n)
        mean, std = F.avg(a).over(f), F.stddev_samp(a).over(f)
        new[f"mean_amount_last_{n}"] = mean
        new[f"std_amount_last_{n}"] = std
        new[f"max_amount_last_{n}"] = F.max(a).over(f)
        new[f"amount_zscore_{n}"] = _zscore(a, mean, std)
    if percentile_rows:
        p = F.percentile(a, F.array(F.lit(0.5), F.lit(0.95))).over(frame(percentile_rows))
        new[f"p50_amount_last_{percentile_rows}"] = p.getItem(0)
        new[f"p95_amount_last_{percentile_rows}"] = p.getItem(1)
    if short_gap_hours:
        running = Window.partitionBy(spec.key, SLICE).orderBy(t).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)
        for h in short_gap_hours:
            hit = F.when(~F.col(CTX) & (F.col("time_since_last_trans") <= 3600 * h), 1).otherwise(0)
            rows = rows.withColumn(f"_hit{h}", hit)
            new[f"_run{h}"] = F.sum(f"_hit{h}").over(running)
    if new:
        rows = rows.withColumns(new)

    extra = ["prev_trans_time", "time_since_last_trans"] + [
        c for c in new if not c.startswith("_run")]
    if short_gap_hours:
        offsets = _carried_totals(rows, spec, [f"_hit{h}" for h in short_gap_hours])
        rows = rows.filter(~F.col(CTX)).join(offsets, [spec.key, SLICE], "left")
        rows = rows.withColumns({
            f"trans_in_last_{h}h": (F.col(f"_run{h}") + F.coalesce(F.col(f"_off__hit{h}"), F.lit(0))).cast("long")
            for h in short_gap_hours})
        extra += [f"trans_in_last_{h}h" for h in short_gap_hours]
    else:
        rows = rows.filter(~F.col(CTX))
    return rows.select(*cols, *extra)


def _cumulative(rows: DataFrame, spec: SliceSpec, value_names: list[str]) -> DataFrame:
    """Cumulative sums (time <= own time, ties included) of ``value_names``
    over real rows, evaluated on every row (probes included), per key."""
    running = Window.partitionBy(spec.key, SLICE).orderBy(spec.time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_cum_{n}": F.sum(n).over(running) for n in value_names})
    # every slice that holds a row or a probe needs its carried total
    per_slice = (rows.filter(F.col(SLICE) > 0)
                 .groupBy(spec.key, SLICE).agg(*[F.sum(n).alias(n) for n in value_names]))
    before = Window.partitionBy(spec.key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(spec.key, SLICE, *[
        F.sum(n).over(before).alias(f"_off_{n}") for n in value_names])
    rows = rows.join(offsets, [spec.key, SLICE], "left")
    return rows.withColumns({
        f"_cum_{n}": F.coalesce(F.col(f"_cum_{n}"), F.lit(0)) + F.coalesce(F.col(f"_off_{n}"), F.lit(0))
        for n in value_names})


def trailing_window_totals(
    df: DataFrame,
    spec: SliceSpec,
    horizons: dict[str, int],
    amount: str = "amount",
    id_col: str | None = None,
    amount_scale: int = 10,
) -> DataFrame:
    """For each row at time t and each horizon h: count of the key's rows
    with time in (t - h, t] and the sum of their non-null amounts (null if
    none). Counts the row itself and every row at equal time.

    ``horizons`` maps a suffix to a length in ``spec.time`` units; adds
    ``tx_count_{suffix}`` and ``amount_sum_{suffix}``. Amounts are summed as
    decimals with ``amount_scale`` places, so the cumulative difference is exact.
    ``id_col`` identifies a row (defaults to ``spec.tiebreak``).
    """
    id_col = id_col or spec.tiebreak
    cols = df.columns
    dec = f"decimal(38,{amount_scale})"
    # One point per row, and one per horizon at the time where its window opens.
    points = F.array(F.struct(F.lit("").alias("h"), F.col(spec.time).alias("t")), *[
        F.struct(F.lit(suffix).alias("h"), (F.col(spec.time) - F.lit(length)).alias("t"))
        for suffix, length in horizons.items()])
    own = F.col("_p.h") == ""
    rows = df.select(spec.key, F.col(id_col).alias("_id"), F.col(amount).cast(dec).alias("_a"),
                     F.struct(*cols).alias("_row"), F.explode(points).alias("_p")).select(
        spec.key, "_id", F.col("_p.h").alias("_h"), F.col("_p.t").alias(spec.time),
        F.when(own, F.col("_row")).alias("_row"),
        F.when(own, 1).otherwise(0).alias("_one"),
        F.when(own & F.col("_a").isNotNull(), 1).otherwise(0).alias("_has"),
        F.when(own, F.col("_a")).alias("_amt"))
    # A point before a hot key's first row has no earlier rows: its totals are 0.
    rows = assign_slices(rows, spec, df).filter(F.col(SLICE).isNotNull())
    cum = _cumulative(rows, spec, ["_one", "_has", "_amt"])

    def at(h: str, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_h") == h, F.col(f"_cum_{name}"))), F.lit(0))

    totals = []
    for suffix in horizons:
        totals += [(at("", "_one") - at(suffix, "_one")).cast("long").alias(f"tx_count_{suffix}"),
                   F.when(at("", "_has") > at(suffix, "_has"), (at("", "_amt") - at(suffix, "_amt")).cast("double"))
                   .alias(f"amount_sum_{suffix}")]
    out = cum.groupBy("_id").agg(F.first("_row", ignorenulls=True).alias("_row"), *totals)
    return out.select("_row.*", *[f"{c}_{suffix}" for suffix in horizons for c in ("tx_count", "amount_sum")])
