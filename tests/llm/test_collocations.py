"""Phrases that are counted through chunks, against counts over all texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txrisk.llm import collocations


def plain_collocations(rows, min_count, top=2000):
    """The same ranking from plain counts of every phrase in every text."""
    small = {k: k + 32 for k in range(65, 91)}
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[k:k + size])) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = defaultdict(list)
    often = {p: a for p, a in f.items() if a >= min_count}
    longest = Counter()
    for (lang, words), a in often.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                longest[lang, words[k:k + size]] = max(longest[lang, words[k:k + size]], a)
    for (lang, words), a in often.items():
        if len(words) > 1 and 100 * longest[lang, words] < 80 * a:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), cuts[k]))
    return {(lang, rank, phrase.decode(), -a, *cut, n[lang], -score)
            for lang, all_ in found.items() for rank, (score, a, phrase, cut) in enumerate(sorted(all_)[:top], 1)}


def mixed_texts():
    """Made-up texts with stock phrases, repeated passages, odd marks and controls."""
    rng = np.random.default_rng(5)
    words = ["la", "Río", "über", "x\x00y", "\x1f", "one", "two", "three", "four", "É", "d'un", "#"] + [f"w{k}" for k in range(60)]
    stock = ["one two three four", "la Río über", "one two", "É d'un", "two three"]
    rows = []
    for k in range(400):
        parts = [stock[rng.integers(len(stock))] if rng.random() < 0.3 else words[min(len(words) - 1, int(rng.exponential(12)))]
                 for _ in range(rng.integers(0, 120))]
        text = "".join(p + str(rng.choice([" ", "  ", "\t", ". ", "\n", " ! ", "\r\n"], p=[.7, .1, .05, .05, .04, .03, .03])) for p in parts)
        rows += [([None, "de", "fr", ""][k % 4], text)] * (1 + 3 * (k % 7 == 0))
    return rows + [("de", None), (None, None), ("de", ""), ("xx", "never enough of it"), ("fr", "la " * 5000), ("fr", "one two " * 2000)]


@pytest.mark.parametrize("portion", [1_000_000, 300])
def test_matches_counts_over_all_texts(spark, monkeypatch, portion):
    monkeypatch.setattr(collocations, "COUNT_WORDS", portion)
    rows = mixed_texts()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, f int")
    found = [tuple(r) for r in collocations.collocations(docs).collect()]
    expected = plain_collocations(rows, 30)
    assert len(expected) > 100 and len(found) == len(expected)
    assert set(found) == expected
    few = {tuple(r) for r in collocations.collocations(docs, top=7).collect()}
    assert few == {r for r in expected if r[1] <= 7}


def test_chunks_of_a_repeated_passage_are_equal():
    rng = np.random.default_rng(6)
    passage = [f"w{k}".encode() for k in rng.integers(0, 500, 600)]

    def chunks(tokens):
        starts = collocations.chunk_starts(tokens)
        return {b" ".join(tokens[a:b + 3]) for a, b in zip(starts, starts[1:])}

    tail = [b"."] * 3
    alone, within = chunks(passage + tail), chunks([b"other", b"start"] * 9 + passage + [b"end"] + tail)
    assert len(alone) > 8 and len(alone - within) <= 2


def test_tables_without_rows_or_text(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("de", None)], "lang string, text string")).count() == 0
