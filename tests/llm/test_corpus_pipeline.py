"""Stages of the corpus pipeline on rows without an id, with a shared id, and repeated."""

import numpy as np

import corpus_pipeline
from tests.llm.test_duplicates import invented_words

SCHEMA = "doc_id long, text string, lang string, n_chars int"


def test_stages_judge_rows_by_their_own_text(spark, tmp_path):
    rng = np.random.default_rng(31)
    text = lambda n: " ".join(invented_words(rng, n))
    item = text(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean, shared, nameless = text(200), text(200), text(200)
    leak = f"{text(80)} {item} {text(80)}"

    def left(stage, rows):
        source = str(tmp_path / stage.__name__)
        spark.createDataFrame([(i, t, "aa", len(t)) for i, t in rows], SCHEMA).write.parquet(source)
        found = stage(spark, spark.read.parquet(source), str(tmp_path)).collect()
        return sorted((r.doc_id or 0, r.text) for r in found)

    good = [(1, clean), (2, shared), (None, nameless)]
    expected = sorted((i or 0, t) for i, t in good)
    assert left(corpus_pipeline.language_id, [*good, (2, "123 !!"), (None, "456 ??")]) == expected
    assert left(corpus_pipeline.decontamination, [*good, (2, leak), (None, leak)]) == expected
    assert left(corpus_pipeline.near_dedup, [*good, (1, clean), (2, clean), (None, shared), (None, nameless)]) == expected


def test_row_numbers_do_not_follow_the_cut_into_tasks(spark, tmp_path):
    spark.range(5000).selectExpr("id doc_id", "cast(id as string) text").repartition(3).write.parquet(f"{tmp_path}/docs")

    def numbers(task_bytes):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
        try:
            rows = corpus_pipeline.numbered(spark.read.parquet(f"{tmp_path}/docs"))
            return {r.doc_id: r["__row"] for r in rows.collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    few, many = numbers("128m"), numbers("4k")
    assert few == many and len(set(few.values())) == 5000


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    """Made-up documents: one of each kind that a stage treats differently."""
    rng = np.random.default_rng(32)
    text = lambda n: " ".join(invented_words(rng, n))
    item, passage = text(40), text(80)
    first, second, copied = text(150), text(150), text(300)
    rows = [(1, f"{first} {passage}", "aa"), (2, f"{second} {passage} end", "aa"), (3, copied, "aa"), (4, copied, None),
            (5, f"{text(60)} {item} {text(60)}", "aa"), (6, "123 456 !!", None), (7, None, None), (None, text(90), "aa")]
    spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 1, 2, 3]
    length = {r.doc_id: r.length for r in packed}
    assert length[2] < 0.8 * length[1]  # its copy of the passage is gone
