"""Trailing counts over idle spells, strict decoding, and results that follow their input."""

import datetime as dt

from pyspark.sql import functions as F

from txrisk.operators.history import trailing_window_totals
from txrisk.operators.segments import normalised_segment
from txrisk.operators.skew import SliceSpec
from txrisk.sources.messages import decode_value
from txrisk.sources.tables import input_tag, published


def test_trailing_counts_after_an_idle_spell(spark):
    """A split card with a pause of two days between two busy hours; amounts with three decimals."""
    times = [600 * k for k in range(10)] + [172_800 + 600 * k for k in range(10)]
    rows = [(7, t, f"T{k:02d}", 0.125) for k, t in enumerate(times)]
    table = spark.createDataFrame(rows, "user_id long, time_s long, transaction_id string, amount double")
    for per_slice in (1_000_000, 4, 1):
        found = trailing_window_totals(table, SliceSpec(rows_per_slice=per_slice), {"24h": 86_400, "1h": 3600}).collect()
        for r in found:
            for name, length in (("24h", 86_400), ("1h", 3600)):
                n = sum(r.time_s - length < t <= r.time_s for t in times)
                assert (r[f"tx_count_{name}"], r[f"amount_sum_{name}"]) == (n, 0.125 * n)


def test_text_after_the_object_is_corrupt(spark):
    """Message values made up for the test."""
    good = '{"transaction_id": "T1", "user_id": 5, "timestamp": "2026-03-02T00:00:00.123456789Z", "amount": 1.5}'
    values = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"{good},{good}", f"{good},null", "[]", "5", "", None]
    cols = decode_value(F.col("v"))
    found = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string").select(
        "k", *[c.alias(n) for n, c in cols.items()]).orderBy("k").collect()
    assert [r.is_corrupt for r in found] == [False, False] + [True] * 8
    assert found[0].user_id == 5 and found[2].user_id is None
    assert found[0].event_ts.replace(tzinfo=None).microsecond == dt.datetime(2026, 3, 2, 0, 0, 0, 123456).microsecond


def test_segments_lose_all_white_space_around_them(spark):
    row = spark.createDataFrame([("\tGold \r\n",)], "s string").select(normalised_segment(F.col("s"))).first()
    assert row[0] == "gold"


def test_saved_results_follow_their_input_and_survive_interruptions(spark, tmp_path):
    data = str(tmp_path / "data")
    spark.range(3).write.parquet(f"{data}/t.parquet")
    before = input_tag(spark, data, "t")
    assert before == input_tag(spark, data, "t")
    spark.range(1).write.mode("append").parquet(f"{data}/t.parquet")
    assert before != input_tag(spark, data, "t")

    calls = []

    def write(path, fail=False):
        calls.append(path)
        spark.range(2).write.parquet(path)
        if fail:
            raise RuntimeError("interrupted")

    base = str(tmp_path / "result")
    try:
        published(spark, base, lambda p: write(p, fail=True))
    except RuntimeError:
        pass
    folder = published(spark, base, write)
    assert folder == published(spark, base, write) and len(calls) == 2
    assert spark.read.parquet(folder).count() == 2
