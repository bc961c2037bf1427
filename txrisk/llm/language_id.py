"""Language identification with interpolated Kneser-Ney character models.

One model per language gives each letter's probability after the three symbols
before it. A text belongs to the language with the lowest cross-entropy per
symbol. Texts are lower-cased and everything between letters counts as one
space, so mark-up and digits carry no weight.

Training counts four-symbol sequences over all labelled texts, and a model keeps
every one of its language, so it grows with them until they hold all that the
language's letters form. What no model knows costs the same in each: the least
probability is one in all letters of all languages. Models are stored together as sorted arrays of
64-bit keys, each with its log-probability in every language. Where that table
would pass ``TABLE_CELLS`` numbers, languages go through in blocks, one pass over
the texts each, so that tasks hold one block at a time.

Rejection is calibrated on the labelled texts: a text is accepted if its
cross-entropy is within ``TOLERANCE`` standard errors, for its length, and
``MARGIN`` of the mean of its predicted language.

Defined results: null texts and texts without a letter have no language
(``und``, score 0) and are rejected; letters outside the Basic Multilingual
Plane share one symbol; equal cross-entropies go to the first language by name;
without labelled texts no language is known and every text is ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts, written
from txrisk.session import ship_package

UNKNOWN = "und"
TABLE_CELLS = 20_000_000
DISCOUNT = 0.75
TOLERANCE, MARGIN = 6.0, 0.5
#: Symbols' worth of evidence behind ``score``, whatever the text's length.
EVIDENCE = 10
PARTIAL_ROWS = 2_000_000


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def sequence_keys(text: str | None) -> np.ndarray:
    """One key per symbol: it and the three before it, 16 bits each. Empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64)
    codes = np.where(letter, np.minimum(codes, 0xFFFF), 32).astype(np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first symbol after a letter ends the word
    symbols = np.concatenate([np.full(3, 32, dtype=np.uint64), codes[keep]])
    return symbols[:-3] << np.uint64(48) | symbols[1:-2] << np.uint64(32) | symbols[2:-1] << np.uint64(16) | symbols[3:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts of a task's texts, by language."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def summed(lang: str) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        sizes.pop(lang)
        for k in range(0, len(keys), 100_000):
            part = keys[k:k + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), pa.array(part), pa.array(n[k:k + 100_000])],
                                             names=["lang", "sequence", "n"])

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            if len(keys := sequence_keys(text.as_py())):
                held.setdefault(lang, []).append(keys)
                sizes[lang] = sizes.get(lang, 0) + len(keys)
                if sum(sizes.values()) > PARTIAL_ROWS:
                    yield from summed(max(sizes, key=sizes.get))
    for lang in list(held):
        yield from summed(lang)


def _index(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` lies in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney model of one language, from its sequence counts.

    Each order holds sorted keys with their discounted probability, and the
    contexts with the weight they leave to the next lower order.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, floor: float):
        self.orders = []
        for symbols in (4, 3, 2, 1):
            context, where = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(where, weights=counts)
            weight = DISCOUNT * np.bincount(where) / total
            self.orders.append((keys, np.maximum(counts - DISCOUNT, 0) / total[where], context, weight))
            if symbols > 1:  # lower orders count the different symbols seen before a sequence
                keys, counts = np.unique(keys & np.uint64((1 << 16 * (symbols - 1)) - 1), return_counts=True)
        self.floor = floor

    def probability(self, wanted: np.ndarray) -> np.ndarray:
        result, left = np.zeros(len(wanted)), np.ones(len(wanted))
        for depth, (keys, value, context, weight) in enumerate(self.orders):
            part = wanted & np.uint64((1 << 16 * (4 - depth)) - 1)
            at, known = _index(keys, part)
            result += left * np.where(known, value[at], 0)
            at, known = _index(context, part >> np.uint64(16))
            left *= np.where(known, weight[at], 1)
        return result + left * self.floor


@dataclass
class LanguageModels:
    """The models of some languages, with a joint table of the sequences any of them holds."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray

    def cross_entropy(self, keys: np.ndarray) -> np.ndarray:
        """Nats per symbol in each language."""
        keys = np.sort(keys)
        at, known = _index(self.keys, keys)
        total = self.logs[at[known]].sum(axis=0, dtype=np.float64)
        if not known.all():
            rest = keys[~known]
            total += [np.log(m.probability(rest)).sum() for m in self.models]
        return -total / len(keys)


def train(labelled: DataFrame, table_cells: int = TABLE_CELLS) -> list[LanguageModels]:
    """Models of all languages in ``labelled`` (text, lang), in blocks; none if there are none."""
    ship_package(labelled.sparkSession)
    counts = written(labelled.where("lang is not null and text is not null").select("text", "lang")
                     .mapInArrow(_count, "lang string, sequence bigint, n bigint")
                     .groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "language-counts")
    letters = counts.select(F.col("sequence").bitwiseAND(0xFFFF)).distinct().count()
    blocks: list[list[str]] = []
    size = 0
    for lang, sequences in sorted(tuple(r) for r in counts.groupBy("lang").count().toLocalIterator()):
        size += sequences
        if not blocks or size * (len(blocks[-1]) + 1) > table_cells:
            blocks.append([])
            size = sequences
        blocks[-1].append(lang)
    return [_train_block(counts, languages, 1 / (letters + 1)) for languages in blocks]


def _train_block(counts: DataFrame, languages: list[str], floor: float) -> LanguageModels:
    models = []
    for lang in languages:
        found = counts.where(F.col("lang") == lang).select("sequence", "n").toArrow()
        keys = found.column("sequence").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        models.append(KneserNey(keys[order], found.column("n").to_numpy()[order], floor))
    keys = np.unique(np.concatenate([m.orders[0][0] for m in models]))
    logs = np.stack([np.log(m.probability(keys)) for m in models], axis=1).astype(np.float32)
    return LanguageModels(languages, models, keys, logs)


def _cross_entropies(models: LanguageModels):
    """Adds a block's cross-entropies to those of each text; a text without a letter has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, symbols = [], []
            for text, before in zip(batch.column(1), batch.column(3).to_pylist()):
                keys = sequence_keys(text.as_py())
                symbols.append(len(keys))
                entropies.append(before + models.cross_entropy(keys).tolist() if len(keys) else [])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(entropies, pa.list_(pa.float64())), pa.array(symbols, pa.int64())],
                                             names=["doc_id", "text", "labelled", "entropies", "symbols"])
    return run


def _classified(docs: DataFrame, blocks: list[LanguageModels]) -> DataFrame:
    """Each text's language of the lowest cross-entropy, and how far it leads the others."""
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "labelled", F.array().cast("array<double>").alias("entropies"),
                         F.lit(0).cast("long").alias("symbols"))
    for k, models in enumerate(blocks):
        scored = scored.mapInArrow(_cross_entropies(models), "doc_id long, text string, labelled boolean, entropies array<double>, symbols long")
        if k + 1 < len(blocks):
            scored = written(scored, "language-entropies")
    languages = F.array(*[F.lit(lang) for models in blocks for lang in models.languages]).cast("array<string>")
    known = F.size("entropies") > 0
    least = F.array_min("entropies")
    lead = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp(EVIDENCE * (F.col("cross_entropy") - e)))
    return scored.withColumn("cross_entropy", least).select(
        "doc_id", F.when(known, F.get(languages, (F.array_position("entropies", least) - 1).cast("int"))).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, 1 / lead).otherwise(0.0).alias("score"), "cross_entropy", "symbols", "labelled")


def identify(docs: DataFrame, models: list[LanguageModels]) -> DataFrame:
    """(doc_id, lang_pred, score, cross_entropy, symbols, accepted, labelled) of each text.

    ``docs``: doc_id, text, and labelled, true for the texts that calibrate rejection.
    """
    ship_package(docs.sparkSession)
    scored = written(_classified(docs, models), "languages")
    fitted = scored.where("labelled and symbols > 0")
    # Both tables have one row a language, of those that the models list.
    mean = F.broadcast(fitted.groupBy("lang_pred").agg(F.avg("cross_entropy").alias("mean")))
    spread = F.broadcast(fitted.join(mean, "lang_pred").groupBy("lang_pred", "mean").agg(
        F.avg(F.col("symbols") * (F.col("cross_entropy") - F.col("mean")) ** 2).alias("spread")))
    limit = F.col("mean") + MARGIN + TOLERANCE * F.sqrt(F.col("spread") / F.col("symbols"))
    accepted = F.coalesce((F.col("symbols") > 0) & (F.col("cross_entropy") <= F.when(F.col("symbols") > 0, limit)), F.lit(False))
    return scored.join(spread, "lang_pred", "left").withColumn("accepted", accepted).drop("mean", "spread")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    docs = read_texts(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = ~held_out & F.col("lang").isNotNull()
    models = train(docs.where(learned))
    return identify(docs.withColumn("labelled", F.coalesce(learned, F.lit(False))), models).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        "lang_pred", "score", "accepted", "cross_entropy")
