"""Operators on single texts: quality rules, token counts, language identification."""

import os
import re

import numpy as np
import pytest

from txrisk.llm import language_id, quality_rules, token_rollup
from txrisk.llm.packing import read_ranks

ODD_TEXTS = [None, "", " \t\n", "word", "a b c d e f g h " * 40, "x" * 50_000, "é 😀 ß\n\né 😀 ß\n", "\x85 \xa0 a"]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    texts = ODD_TEXTS + [" ".join(rng.choice(["the", "of", "a#", "b|\n", "c\n", "dd"], 60)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, "extra", 1) for k, t in enumerate(texts)], "doc_id int, text string, words string, n_words int")
    rows = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.quality_rules(docs.limit(0)).count() == 0


def test_quality_verdict_follows_the_threshold_table(spark):
    clean = " ".join(f"the plain sentence {k} of number {k * k} is fine" for k in range(12))
    marked = clean.replace(" ", "## ")
    docs = spark.createDataFrame([(1, clean), (2, marked)], "doc_id int, text string")
    assert {r.doc_id: r.kept for r in quality_rules.quality_rules(docs).collect()} == {1: True, 2: False}
    never = [quality_rules.Rule("words", "n_words", low=1e9)]
    assert not any(r.kept for r in quality_rules.quality_rules(docs, never).collect())


def change(action, tokens, previous=None, source="a", lang="en"):
    return (source, lang, "v1", action, tokens, previous)


def test_rollup_counts_each_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, action string, tokens long, previous_tokens long"
    store = str(tmp_path / "store")
    batch = lambda rows: spark.createDataFrame(rows, schema)
    token_rollup.commit_batch(batch([change("insert", 10), change("insert", 5), change("insert", 7, source=None),
                                     change("insert", None, lang="de")]), store, "b1")
    for _ in range(3):
        token_rollup.commit_batch(batch([change("delete", 5), change("revise", 12, 10)]), store, "b2")
    token_rollup.commit_batch(batch([]), store, "b3")
    # an interrupted batch: its deltas are there, its ledger row is not
    spark.read.parquet(f"{store}/deltas").selectExpr("'b4' batch_id", "'lost' attempt", "source", "lang", "tokenizer", "documents", "tokens") \
        .write.mode("append").parquet(f"{store}/deltas")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, store).collect()}
    assert found == {("a", "en"): (1, 12), (None, "en"): (1, 7), ("a", "de"): (1, 0)}
    with pytest.raises(Exception, match="unknown action"):
        token_rollup.commit_batch(batch([change("drop", 1)]), store, "b5")


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t for t in ODD_TEXTS if t] + ["a<|endoftext|>b", "two  spaces\n\n end "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counted = token_rollup.with_token_counts(docs, read_ranks()).collect()
    assert [r.tokens for r in sorted(counted)] == [len(reference.encode(t, add_special_tokens=False).ids) for t in texts]


#: Word parts that make up invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "shi"], "bb": ["sch", "ein", "ung", "ver", "ach"], "cc": ["да", "не", "ро", "ст", "ко"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_languages_are_recognised_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(k, invented(rng, lang, 40), lang) for k, lang in enumerate(list(SYLLABLES) * 30)]
    train = spark.createDataFrame(rows[:60] + [(900, None, "aa"), (901, "no label", None)], "doc_id long, text string, lang string")
    models = language_id.train(train)
    assert [m.languages for m in models] == [["aa", "bb", "cc"]]
    odd = [(500, None), (501, "123 !!"), (502, "KATO miru"), (503, "zzqx wvvq xqzz " * 30), (504, "𐐀𐐁")]
    tests = spark.createDataFrame([(i, t, i < 60) for i, t, _ in rows] + [(i, t, False) for i, t in odd],
                                  "doc_id long, text string, labelled boolean")
    found = {r.doc_id: r for r in language_id.identify(tests, models).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows)
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und", "und", "aa"]
    assert not any(found[i].accepted for i in (500, 501, 503))
    assert all(0 <= r.score <= 1 for r in found.values())
    blocks = language_id.train(train, table_cells=1)
    assert [m.languages for m in blocks] == [["aa"], ["bb"], ["cc"]]
    again = {r.doc_id: r for r in language_id.identify(tests, blocks).collect()}
    assert all(again[i].lang_pred == r.lang_pred and again[i].score == pytest.approx(r.score, abs=1e-4) for i, r in found.items())


def test_a_hundred_languages(spark):
    """Made-up languages, each with its own dozen of syllables; every sequence counts."""
    rng = np.random.default_rng(15)
    syllables = [["".join(rng.choice(list("abdegiklmnoprstuvz"), 3)) for _ in range(12)] for _ in range(100)]
    text = lambda k: " ".join("".join(rng.choice(syllables[k], 2)) for _ in range(60))
    rows = [(k, text(k % 100), f"l{k % 100:02d}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(docs.where("doc_id < 300"), table_cells=100_000)
    assert sum(len(m.languages) for m in models) == 100 and len(models) > 3
    distinct = {(lang, int(k)) for i, t, lang in rows[:300] for k in language_id.sequence_keys(t)}
    assert sum(len(m.orders[0][0]) for block in models for m in block.models) == len(distinct)
    found = language_id.identify(docs.where("doc_id >= 300").selectExpr("doc_id", "text", "false labelled"), models).collect()
    assert len(found) == 100 and np.mean([r.lang_pred == f"l{r.doc_id % 100:02d}" for r in found]) > 0.97


def test_a_language_model_is_a_distribution():
    keys = np.unique(np.concatenate([language_id.sequence_keys("abba abab baba aabb")]))
    model = language_id.KneserNey(keys, np.arange(1, len(keys) + 1), 1 / 4)
    symbols = np.array([ord("a"), ord("b"), 32], dtype=np.uint64)
    for context in np.unique(keys >> np.uint64(16)):
        total = model.probability(context << np.uint64(16) | symbols).sum()
        assert total + model.floor * 0 <= 1 + 1e-9 and total > 0.9


def test_no_labels_means_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.train(docs) == []
    found = language_id.identify(docs.selectExpr("doc_id", "text", "false labelled"), []).first()
    assert found.lang_pred == "und" and not found.accepted
