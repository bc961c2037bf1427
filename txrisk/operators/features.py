"""Feature sets for training and for the library's behaviour profile.

Both are one history pass (see :mod:`txrisk.operators.history`) plus
stateless columns, so each costs one shuffle of the transactions by card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.amounts import amount_bin, high_amount_flag, very_low_amount_flag
from txrisk.functions.components import interaction_columns, proxy_columns
from txrisk.functions.timeparts import cyclical_columns, relative_time_columns
from txrisk.operators.history import per_card_history
from txrisk.operators.skew import SliceSpec
from txrisk.schema import CARD_TX_COLS, V_COLS

LOOKBACKS = (5, 10, 30)
SHORT_GAP_HOURS = (1, 6, 24)

# The 45 model inputs, in the order the assembler takes them.
MODEL_INPUTS = (
    ["amount"] + V_COLS + [
        "hour_of_day", "day_of_week", "time_since_last_trans", "rolling_mean_amount",
        "rolling_std_amount", "rolling_count_trans", "amount_zscore", "unusual_hour",
        "trans_in_last_hour", "high_amount_flag", "very_low_amount_flag",
        "merchant_risk_score", "location_risk_score", "pca_magnitude",
        "amount_velocity_interaction", "risk_time_interaction",
    ]
)

# The nine headline features compared between classes.
HEADLINE_FEATURES = [
    "time_since_last_trans", "rolling_mean_amount", "rolling_std_amount", "amount_zscore",
    "unusual_hour", "trans_in_last_hour", "high_amount_flag", "merchant_risk_score",
    "pca_magnitude",
]

TRAINING_COLUMNS = CARD_TX_COLS + [
    "hour_of_day", "day_of_week", "prev_trans_time", "time_since_last_trans",
    "rolling_mean_amount", "rolling_std_amount", "rolling_count_trans", "amount_zscore",
    "unusual_hour", "trans_in_last_hour", "high_amount_flag", "very_low_amount_flag",
    "merchant_risk_score", "location_risk_score", "pca_magnitude",
    "amount_velocity_interaction", "risk_time_interaction",
]

BEHAVIOUR_COLUMNS = CARD_TX_COLS + [
    "prev_trans_time", "time_since_last_trans",
    *[f"trans_in_last_{h}h" for h in SHORT_GAP_HOURS],
    *[f"{s}_{n}" for n in LOOKBACKS for s in (
        f"mean_amount_last", f"std_amount_last", f"max_amount_last", "amount_zscore")],
    "hour_of_day", "day_of_week", "is_weekend", "is_night", "amount_bin",
]


def relative_time_flags(df: DataFrame, time_col: str = "time_s") -> DataFrame:
    return df.withColumns(relative_time_columns(time_col))


def amount_bins_flags(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    a = F.col(amount_col)
    return df.withColumns({
        "amount_bin": amount_bin(a),
        "high_amount_flag": high_amount_flag(a),
        "very_low_amount_flag": very_low_amount_flag(a),
    })


def cyclical_encoding(df: DataFrame, time_col: str = "time_s") -> DataFrame:
    parts = relative_time_columns(time_col)
    return df.withColumns(cyclical_columns(parts["hour_of_day"], parts["day_of_week"]))


def stateless_training_columns(df: DataFrame) -> DataFrame:
    """Model inputs that need no history: time parts, amount flags, proxies."""
    parts = relative_time_columns("time_s")
    a = F.col("amount")
    return df.withColumns({
        "hour_of_day": parts["hour_of_day"],
        "day_of_week": parts["day_of_week"],
        "unusual_hour": parts["unusual_hour"],
        "high_amount_flag": high_amount_flag(a),
        "very_low_amount_flag": very_low_amount_flag(a),
        **proxy_columns(),
    })


def training_features(df: DataFrame, spec: SliceSpec = SliceSpec(), dedupe: bool = False) -> DataFrame:
    """The training feature table: card rows plus 18 derived columns.
    With ``dedupe``, identical copies in ``df`` count once."""
    hist = per_card_history(df, spec, recent_short_gap_rows=5, profile_rows=5, dedupe=dedupe)
    out = stateless_training_columns(hist).withColumns(interaction_columns())
    return out.select(*TRAINING_COLUMNS)


def behaviour_features(df: DataFrame, spec: SliceSpec = SliceSpec(),
                       lookbacks=LOOKBACKS, short_gap_hours=SHORT_GAP_HOURS,
                       dedupe: bool = False) -> DataFrame:
    """The library's behaviour profile: gaps, lifetime short-gap counts,
    rolling statistics over several lookbacks, time flags and amount bands."""
    hist = per_card_history(df, spec, short_gap_hours=tuple(short_gap_hours),
                            lookbacks=tuple(lookbacks), dedupe=dedupe)
    parts = relative_time_columns("time_s")
    out = hist.withColumns({
        "hour_of_day": parts["hour_of_day"],
        "day_of_week": parts["day_of_week"],
        "is_weekend": parts["is_weekend"],
        "is_night": parts["is_night"],
        "amount_bin": amount_bin(F.col("amount")),
    })
    return out.select(*BEHAVIOUR_COLUMNS)


def history_snapshot(history: DataFrame, rows: int = 5) -> DataFrame:
    """Per card, its last ``rows`` rows of ``history`` and the features that they give its next transaction.

    A card's last rows are first sought per day, so no task sorts a card's whole history.
    """
    last = [F.desc("time_s"), F.desc("transaction_id")]
    day = history.withColumn("_day", F.floor(F.col("time_s") / 86_400))
    for part in (["user_id", "_day"], ["user_id"]):
        day = day.withColumn("_r", F.row_number().over(Window.partitionBy(*part).orderBy(*last))).where(F.col("_r") <= rows)
    listed = F.sort_array(F.collect_list(F.struct("_r", "amount", "time_since_last_trans"))).alias("_rows")
    return day.groupBy("user_id").agg(
        F.max("time_s").alias("last_time_s"), listed, F.avg("amount").alias("next_mean_amount"),
        F.stddev_samp("amount").alias("next_std_amount"), F.count(F.lit(1)).alias("next_count"),
        F.count_if(F.col("time_since_last_trans") < 3600).alias("next_short_gaps")).select(
        "user_id", "last_time_s", F.col("_rows.amount").alias("recent_amounts"), F.col("_rows.time_since_last_trans").alias("recent_gaps"),
        "next_mean_amount", "next_std_amount", "next_count", "next_short_gaps")


def means_by_label(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Mean of each feature per class, one feature per row (mean_normal, mean_fraud).

    One grouped aggregation (two groups), then a transpose of the tiny result.
    """
    agg = df.groupBy(label).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features])
    long = agg.unpivot(label, features, "feature", "mean")
    wide = long.groupBy("feature").pivot(label, [0, 1]).agg(F.first("mean"))
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    return wide.select("feature", F.col("0").alias("mean_normal"),
                       F.col("1").alias("mean_fraud")).orderBy(order)


def deviation_by_label(features: DataFrame) -> DataFrame:
    """Per label: rows, mean gap (first-row sentinel included), mean rolling
    mean and mean z-score over non-null values."""
    return features.groupBy("label").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg(F.col("time_since_last_trans").cast("double")).alias("mean_gap"),
        F.avg("rolling_mean_amount").alias("mean_rolling_mean"),
        F.avg("amount_zscore").alias("mean_zscore"),
    )
