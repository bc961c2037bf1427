"""Find personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Each kind has a pattern, a check of what it matched and a score. Card numbers
must pass the Luhn checksum and bank accounts (IBAN) the mod-97 one. A word
that names the kind within ``NEARBY`` characters raises the score, one that
speaks for some other number lowers it; a span is reported from ``MIN_SCORE``
on. E-mail and network addresses, cards of 16 to 19 digits and phone numbers with
a country code are certain by their form: words change their score, but they are
always reported. Shorter cards and national phone numbers need a word beside them.

Of overlapping spans of the certain kinds each is reported under its own kind;
other kinds leave out what overlaps them. Every pattern reads a text once, however
long its runs of digits or letters are. Positions count characters. Defined
results: null and empty texts have no span; every row is searched on its own,
so repeated rows and rows without an id each have theirs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read_texts
from txrisk.session import ship_package

MIN_SCORE = 0.5
#: What a word nearby adds to a score or takes from it.
RAISED, LOWERED = 0.4, 0.3
NEARBY = 40
#: Words for some other number, in English, German, French and Spanish.
OTHER_NUMBERS = frozenset("isbn issn version invoice order serial rechnung auftrag facture commande factura pedido".split())

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
SPANS = "array<struct<kind: string, start: int, end: int, score: double, certain: boolean>>"


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, sought from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern).finditer
    return lambda text: (m.span() for m in found(text))


def digits_of(span: str) -> list[int]:
    return [int(c) for c in span if "0" <= c <= "9"]


def luhn(span: str) -> bool:
    """Every second digit from the right doubled, the digits' sum is a multiple of ten."""
    digits = digits_of(span)[::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod_97(span: str) -> bool:
    """The first four characters moved to the end and letters read as 10 to 35, the number leaves 1."""
    plain = span.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_network_address(span: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))


def with_digits(least: int, most: int, check: Callable[[str], bool] = lambda span: True) -> Callable[[str], bool]:
    return lambda span: least <= sum("0" <= c <= "9" for c in span) <= most and check(span)


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    certain: bool
    words: frozenset[str]


CARD_WORDS = frozenset("card credit visa mastercard amex karte kreditkarte carte tarjeta".split())
PHONE_WORDS = frozenset("phone tel telephone mobile cell call fax telefon handy anrufen téléphone appeler teléfono móvil llamar".split())
#: In the order in which spans are reported. Patterns begin at the first digit of a run only, so that none is read twice.
KINDS = (
    Kind("email", addresses, lambda span: True, 0.9, True, frozenset("email mail contact correo courriel".split())),
    Kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_network_address, 0.6, True, frozenset("ip host server address".split())),
    Kind("card", matches(r"[0-9]++(?:[ -][0-9]++)*+"), with_digits(16, 19, luhn), 0.8, True, CARD_WORDS),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), with_digits(8, 15), 0.7, True, PHONE_WORDS),
    Kind("iban", matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), mod_97, 0.8, False,
         frozenset("iban account bank konto compte cuenta".split())),
    Kind("short_card", matches(r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+"), with_digits(13, 15, luhn), 0.3, False, CARD_WORDS),
    Kind("national_phone", matches(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?)?[0-9]++(?:[ .-][0-9]++)*+"), with_digits(7, 12), 0.2, False, PHONE_WORDS),
)


def nearby_words(text: str, start: int, end: int) -> set[str]:
    return set(re.findall(r"\w+", f"{text[max(0, start - NEARBY):start]} {text[end:end + NEARBY]}".lower()))


def personal_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, certain) of all personal data in a text, by kind and place."""
    found: list[tuple[str, int, int, float, bool]] = []
    taken: list[tuple[int, int]] = []
    for kind in KINDS:
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            words = nearby_words(text, start, end)
            score = kind.score + RAISED * bool(words & kind.words) - LOWERED * bool(words & OTHER_NUMBERS)
            if kind.certain or score >= MIN_SCORE and not any(a < end and start < b for a, b in taken):
                found.append((kind.name, start, end, round(min(max(score, 0.0), 1.0), 2), kind.certain))
                taken.append((start, end))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = ("kind", "start", "end", "score", "certain")
        spans = [[dict(zip(names, span)) for span in personal_spans(text.as_py() or "")] for text in batch.column(1)]
        kinds = pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_()))))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kinds))], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the personal data of every text, with kind, place and score."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, f"doc_id long, spans {SPANS}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    certain = F.filter("spans", lambda s: s["certain"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")
    found = find_personal_data(read_texts(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", *[count(k.name).alias(f"n_{k.name}") for k in KINDS if k.certain],
                        F.sha2(places(certain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
