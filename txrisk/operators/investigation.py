"""What fraud investigators ask of cards, merchants and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.components import connected_components
from txrisk.operators.segments import earlier_fraud_rate


def country_code(country: Column) -> Column:
    """Upper case without surrounding white space; null when blank."""
    return F.nullif(F.upper(F.regexp_replace(country, r"^\s+|\s+$", "")), F.lit(""))


def previous_within(tx: DataFrame, key: str, seconds: int, columns: list[str]) -> DataFrame:
    """Each row whose direct predecessor on ``key`` is at most ``seconds`` older, as structs ``row`` and ``prev``.

    Rows of a key are ordered by ts, then transaction_id. A near predecessor
    lies in the same time slot of that length or the one before, so each slot is
    sorted alone, after the last row of the slot before it.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000))
    rows = tx.select(key, slot.alias("_slot"), F.struct("ts", "transaction_id", *columns).alias("row"))
    ends = rows.groupBy(key, "_slot").agg(F.max("row").alias("row"))
    both = rows.withColumn("_own", F.lit(True)).unionByName(
        ends.withColumn("_slot", F.col("_slot") + 1).withColumn("_own", F.lit(False)))
    before = F.lag("row").over(Window.partitionBy(key, "_slot").orderBy("row"))
    gap = F.unix_micros("row.ts") - F.unix_micros("prev.ts")
    return both.withColumn("prev", before).where(F.col("_own") & (gap <= seconds * 1_000_000)).select(key, "row", "prev")


def merchant_category_risk(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Smoothed fraud rate of each transaction's merchant category on earlier UTC days."""
    known = tx.join(merchants.where("mcc is not null").select("merchant_id", "mcc"), "merchant_id")
    return earlier_fraud_rate(known, "mcc").select(
        "transaction_id", "merchant_id", "mcc", "tx_before", "fraud_before", F.col("risk").alias("category_risk"))


def cross_border_share(tx: DataFrame, holders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Whether each transaction is outside the card's home country, and the card's share of such ones."""
    placed = (tx.join(holders.select("user_id", country_code(F.col("home_country")).alias("home_country")), "user_id", "left")
              .join(merchants.select("merchant_id", country_code(F.col("country")).alias("merchant_country")), "merchant_id", "left")
              .withColumn("is_cross_border", (F.col("home_country") != F.col("merchant_country")).cast("int")))
    share = placed.groupBy("user_id").agg(F.avg("is_cross_border").alias("cross_border_share"))
    return placed.join(share, "user_id").select(
        "transaction_id", "user_id", "home_country", "merchant_country", "is_cross_border", "cross_border_share")


def credit_utilisation(tx: DataFrame, holders: DataFrame, max_share: float = 1.0) -> DataFrame:
    """Each card's daily spend as a share of its credit limit."""
    daily = tx.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"))
    share = F.when(F.col("credit_limit") > 0, F.col("spend") / F.col("credit_limit"))
    return (daily.join(holders.select("user_id", "credit_limit"), "user_id", "left").withColumn("utilisation", share)
            .withColumn("over_limit", F.coalesce((F.col("utilisation") > max_share).cast("int"), F.lit(0)))
            .select("user_id", "day", "tx_count", "spend", "credit_limit", "utilisation", "over_limit"))


def impossible_travel(tx: DataFrame, merchants: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Transactions of a card that was in another country shortly before."""
    countries = merchants.select("merchant_id", country_code(F.col("country")).alias("country")).where("country is not null")
    return (previous_within(tx.join(countries, "merchant_id"), "user_id", max_gap_seconds, ["country"])
            .where("row.country != prev.country")
            .select("row.transaction_id", "user_id", "row.ts", "row.country", F.col("prev.transaction_id").alias("prev_transaction_id"),
                    F.col("prev.country").alias("prev_country"),
                    ((F.unix_micros("row.ts") - F.unix_micros("prev.ts")) / F.lit(1e6)).alias("gap_s")))


def compromise_points(tx: DataFrame, days: int = 14) -> DataFrame:
    """Merchants by the share of their visitors whose card was first misused within ``days`` of a visit."""
    first = tx.where("label = 1").groupBy("user_id").agg(F.min("ts").alias("first_fraud"))
    visits = (tx.where("label = 0 and merchant_id is not null").join(first, "user_id", "left")
              .where("first_fraud is null or ts < first_fraud"))
    soon = F.unix_micros("first_fraud") - F.unix_micros("ts") <= days * 86_400_000_000
    cards = visits.groupBy("merchant_id", "user_id").agg(F.max(F.coalesce(soon, F.lit(False)).cast("int")).alias("hit"))
    merchants = cards.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("exposed_cards"), F.sum("hit").alias("compromised_cards"))
    average = merchants.agg((F.sum("compromised_cards") / F.sum("exposed_cards")).alias("average"))
    rate = F.col("compromised_cards") / F.col("exposed_cards")
    return merchants.crossJoin(F.broadcast(average)).select(  # one row
        "merchant_id", "exposed_cards", "compromised_cards", rate.alias("compromise_rate"),
        F.when(F.col("average") > 0, rate / F.col("average")).alias("lift"))


def fraud_rings(tx: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """Cards tied together by frauds at one merchant within ``span_seconds``, over any number of links.

    Frauds that are near in time are joined through those between them, so only
    direct neighbours at a merchant are linked.
    """
    frauds = tx.where("label = 1 and merchant_id is not null")
    links = previous_within(frauds, "merchant_id", span_seconds, ["user_id"]).select(
        F.col("row.user_id").alias("a"), F.col("prev.user_id").alias("b"))
    rings = connected_components(links).withColumnsRenamed({"node": "user_id", "component": "ring_id"})
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    cards = frauds.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fraud_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("fraud_amount"))
    return rings.join(sizes, "ring_id").join(cards, "user_id").select(
        "user_id", "ring_id", "ring_size", "fraud_count", "fraud_amount")


def reconcile_alerts(alerts: DataFrame, messages: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Daily counts of alerts (log, alert_time, transaction_id, copies) with and without a message behind them."""
    delay = F.unix_micros("alert_time") - F.unix_micros("msg_ts")
    seen = messages.where("transaction_id is not null").select("transaction_id", "msg_ts").distinct()
    found = (alerts.join(seen, "transaction_id", "left").groupBy("log", "alert_time", "transaction_id", "copies").agg(
        F.coalesce(F.max(delay.between(0, max_delay_seconds * 1_000_000)), F.lit(False)).alias("matched"),
        (F.count("msg_ts") > 0).alias("known")))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))
    matched, known = F.col("matched"), F.col("known")
    return found.groupBy("log", F.to_date("alert_time").alias("day")).agg(
        F.sum("copies").alias("alerts"), total(matched).alias("matched"),
        total(~matched & known).alias("wrong_time"), total(~known).alias("unknown_id"))


def alert_outcomes(events: DataFrame, alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Daily precision, recall and missed fraud of alerts against the latest verdict on each event.

    ``alerts`` are parsed lines of any alert log whose ids are those of the events.
    """
    latest = verdicts.groupBy("transaction_id", "user_id").agg(F.max_by("label", F.struct("labelled_at", "label_id")).alias("label"))
    judged = (events.join(latest, ["transaction_id", "user_id"])
              .join(alerts.select("transaction_id").distinct().withColumn("alerted", F.lit(True)), "transaction_id", "left"))
    fraud, alerted = F.col("label") == 1, F.col("alerted").isNotNull()
    daily = judged.groupBy(F.to_date("msg_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(fraud).alias("frauds"), F.count_if(alerted).alias("alerted"),
        F.count_if(fraud & alerted).alias("caught"),
        F.coalesce(F.sum(F.when(fraud & ~alerted, F.col("amount"))), F.lit(0.0)).alias("missed_amount"))
    share = lambda total: F.when(F.col(total) > 0, F.col("caught") / F.col(total)).otherwise(F.lit(0.0))
    return daily.select("day", "labelled", "frauds", "alerted", "caught", share("alerted").alias("precision"),
                        share("frauds").alias("recall"), "missed_amount")
