"""Document ranking: equal to the same ranking stated in SQL, and a sharing plan that loses no term."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.compare import assert_same
from txrisk.llm import search


def in_sql(folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.sql(search.DOCUMENT_RANKS_SQL)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ranks_equal_those_of_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(search.benchmark_matches(spark, folder), in_sql(folder), keys=["item_id", "rank"], rtol=0, atol=0)


def made_up_tables(spark):
    rng = np.random.default_rng(8)
    words = np.array(["The", "of", "naïve", "x1", "É", "été", "2026"] + [f"w{k}" for k in range(80)])
    text = lambda n: " - ".join(words[np.minimum(rng.exponential(9, n).astype(int), len(words) - 1)])
    docs = [(k, text(rng.integers(0, 80)), "x", 1) for k in range(300)]
    docs += [(k + 300, docs[k][1], "x", 1) for k in range(0, 60, 2)] + [(900, None, "x", 1), (901, "...", "x", 1), (902, "w3 " * 9000, "x", 1)]
    items = [(k, text(rng.integers(1, 50)), 0) for k in range(40)] + [(40, "w5 " * 30, 0), (41, "", 0), (42, None, 0), (43, "unheard", 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, term string, rank int"),
            spark.createDataFrame(items, "item_id long, text string, score int"))


def test_blocks_of_items_and_documents_give_the_same_ranks(spark, tmp_path, monkeypatch):
    docs, items = made_up_tables(spark)
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    items.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tmp_path}/{table}.parquet/*.parquet')")
    expected = con.sql(search.DOCUMENT_RANKS_SQL).df()
    assert_same(search.rank_documents(docs, items), expected, keys=["item_id", "rank"], rtol=0, atol=0)
    monkeypatch.setattr(search, "BLOCK_TERMS", 300)
    monkeypatch.setattr(search, "CELLS", 10_000)
    monkeypatch.setattr(search, "SEGMENT", 5)
    assert_same(search.rank_documents(docs.repartition(7), items), expected, keys=["item_id", "rank"], rtol=0, atol=0)


def test_shared_sets_add_up_to_every_item():
    rng = np.random.default_rng(9)
    items = [rng.integers(0, 30, rng.integers(1, 60)).tolist() for _ in range(50)]
    plan = search.share_terms(items)
    sums = [Counter({int(t): int(n)}) for t, n in zip(plan.term, plan.times)]
    for first, left, right in plan.levels:
        assert first == len(sums)
        sums += [sums[a] + sums[b] for a, b in zip(left, right)]
    covers = [plan.cover[a:b] for a, b in zip(plan.starts, plan.starts[1:])]
    assert [sum((sums[k] for k in c), Counter()) for c in covers] == [Counter(i) for i in items]
    assert len(plan.cover) < sum(len(set(i)) for i in items) / 2


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (1, "a"), (2, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b"), (7, "B!"), (7, "B!"), (7, "c")], "item_id long, text string")
    found = sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in search.rank_documents(docs, items).collect())
    assert found == [(0, 1, 2), (0, 2, 2), (0, 3, 0), (7, 1, 2), (7, 2, 2), (7, 3, 0)]
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
