"""Hot keys are cut by row count, whatever their rhythm."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators.history import per_card_history
from txrisk.operators.skew import SLICE, SliceSpec, assign_slices


def _cards(spark):
    """Card 7 has a busy spell, one crowded instant and long pauses; card 8 is quiet."""
    times = [*range(100, 160), *[500] * 9, 90_000, 90_001, 4_000_000]
    rows = [(7, t, f"T{k:03d}", float(k % 7)) for k, t in enumerate(times)] + [(8, 5, "U1", 1.0), (8, 9, "U2", None)]
    return spark.createDataFrame(rows, "user_id long, time_s long, transaction_id string, amount double")


@pytest.mark.parametrize("target", [4, 10])
def test_no_slice_is_crowded_unless_one_instant_is(spark, target):
    rows = assign_slices(_cards(spark), SliceSpec(rows_per_slice=target))
    slices = rows.groupBy("user_id", SLICE).agg(
        F.count(F.lit(1)).alias("n"), F.min("time_s").alias("first"), F.max("time_s").alias("last")).collect()
    card = sorted((r for r in slices if r.user_id == 7), key=lambda r: r[SLICE])
    assert all(r.n <= 2 * target or r.first == r.last for r in card)
    assert all(a["last"] < b["first"] for a, b in zip(card, card[1:]))
    assert [r[SLICE] for r in slices if r.user_id == 8] == [0]


def test_history_is_the_same_in_slices_of_any_size(spark):
    options = dict(short_gap_hours=(1, 24), recent_short_gap_rows=5, profile_rows=5, lookbacks=(10,))

    def found(target):
        out = per_card_history(_cards(spark), SliceSpec(rows_per_slice=target), **options)
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in out.orderBy("transaction_id").collect()]

    whole = found(1_000_000)
    assert found(4) == whole and found(1) == whole


def test_rows_are_not_looked_up_where_no_card_is_hot(spark, capsys):
    def plan(target):
        per_card_history(_cards(spark), SliceSpec(rows_per_slice=target), profile_rows=5).explain()
        return capsys.readouterr().out

    assert "Join" in plan(4)
    assert "Join" not in plan(1_000_000)
