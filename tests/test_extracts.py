import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, same_rows
from tests.conftest import sf_dir
from txrisk.operators import sampling
from txrisk.operators.history import per_card_history
from txrisk.operators.features import HEADLINE_FEATURES, history_snapshot
from txrisk.operators.skew import SliceSpec
from txrisk.plans import features, training
from txrisk.schema import V_COLS
from txrisk.sources.tables import current_table, read_card_tx


def test_csv_extract_gets_the_features_of_its_cards(spark, duck, tmp_path):
    """Lines of real rows with made-up repeats and gaps, in two orders."""
    tx = read_card_tx(spark, sf_dir(), ["time_s", *V_COLS, "amount", "label"]).drop("transaction_id")
    lines = tx.unionByName(tx.orderBy("time_s", "v1").limit(3)).selectExpr(
        "time_s Time", *[f"{c} {c.upper()}" for c in V_COLS], "amount Amount", "label Class")
    for name, order in (("a", "V1"), ("b", "V2")):
        lines.repartition(3, order).write.option("header", "true").csv(str(tmp_path / name))
    made = {n: features.csv_feature_table(spark, str(tmp_path / n), str(tmp_path / f"{n}-out")) for n in "ab"}
    assert same_rows(made["a"], made["b"])
    assert same_rows(made["a"].select("time_s", *V_COLS, "amount", "label"), lines.toDF("time_s", *V_COLS, "amount", "label"))
    cards = made["a"].groupBy("v1", "v2", "v3").agg(F.count_distinct("user_id").alias("n"))
    assert cards.where("n != 1").isEmpty() and made["a"].where("user_id is null or abs(user_id) > 999").isEmpty()
    pdf = made["a"].toPandas()
    con = duck.cursor()
    con.register("lines", pdf)
    order = "time_s, " + ", ".join(f"{c} NULLS FIRST" for c in [*V_COLS, "amount", "label"])
    expected = con.sql(f"""SELECT user_id, time_s, amount, coalesce(time_s - lag(time_s) OVER w, 999999) AS time_since_last_trans,
      avg(amount) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_mean_amount
      FROM lines WINDOW w AS (PARTITION BY user_id ORDER BY {order})""")
    assert_same(made["a"].select(*expected.columns), expected, rtol=1e-7)
    means = current_table(spark, str(tmp_path / "a-out" / "class_means"))
    assert means.count() == len(HEADLINE_FEATURES)


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 40])
def test_snapshot_foretells_the_next_transaction(spark, rows_per_slice):
    tx = read_card_tx(spark, sf_dir(), ["user_id", "time_s", "amount"])
    spec = SliceSpec(rows_per_slice=rows_per_slice)
    snapshot = history_snapshot(per_card_history(tx, spec))
    following = tx.groupBy("user_id").agg(F.max("time_s").alias("time_s")).selectExpr(
        "concat('next-', user_id) transaction_id", "user_id", "time_s + 100 time_s", "1.0D amount")
    after = per_card_history(tx.unionByName(following), recent_short_gap_rows=5, profile_rows=5).where("transaction_id like 'next-%'")
    assert_same(snapshot.select("user_id", "last_time_s", "next_mean_amount", "next_std_amount", "next_count", "next_short_gaps"),
                after.selectExpr("user_id", "prev_trans_time last_time_s", "rolling_mean_amount next_mean_amount", "rolling_std_amount next_std_amount",
                                 "rolling_count_trans next_count", "trans_in_last_hour next_short_gaps").toPandas(), keys=["user_id"], rtol=1e-7)
    assert snapshot.where("size(recent_amounts) != next_count or size(recent_gaps) != next_count").isEmpty()


def test_stratified_split_keeps_each_label_share(spark):
    split = training.stratified_split(spark, sf_dir())
    for row in split.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("train")).collect():
        assert abs(row.train - 0.8 * row.n) < 1 and 0 < row.train < row.n
    small = spark.createDataFrame([(f"T{k}", 0 if k < 5 else 1 if k < 7 else 2) for k in range(8)], "transaction_id string, label int")
    train = {r.label: r.n for r in sampling.stratified_split(small).where("split = 'train'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert train == {0: 4, 1: 1}
    wide = sampling.stratified_split(small.repartition(5), buckets=2)
    assert same_rows(wide.select("transaction_id", "split"), sampling.stratified_split(small).select("transaction_id", "split"))
    assert not same_rows(split, training.stratified_split(spark, sf_dir(), seed=7))
