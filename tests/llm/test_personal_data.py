"""Personal data against plain patterns, and the words that decide unclear numbers. All addresses and numbers are made up."""

import hashlib
import random
import re
import time

import pytest

from txrisk.llm.personal_data import document_personal_data, find_personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, span):
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if fits(kind, m.group())]


def certain_spans(text):
    return [s[:3] for s in personal_spans(text) if s[4]]


@pytest.mark.parametrize("letters", ["a@.b-1_", "0123456789 -", "12. .25", "+12() -.", "é@a.1 +-0"])
def test_spans_equal_those_of_the_plain_patterns(letters):
    rng = random.Random(letters)
    found = 0
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
        assert certain_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 50


@pytest.mark.parametrize("text, kinds", [
    ("IBAN DE89 3704 0044 0532 0130 00 please", ["iban"]),
    ("IBAN DE88 3704 0044 0532 0130 00 please", []),
    ("my card is 3782 822463 10005 ok", ["short_card"]),
    ("part 3782 822463 10005 ok", []),
    ("call me: (030) 901-8201", ["national_phone"]),
    ("order no. 030 901-8201, call to ask", []),
    ("number 030 901-8201", []),
    ("call +49 30 901-8201 now", ["phone"]),
    ("invoice 4111 1111 1111 1111", ["card"]),
])
def test_checksums_and_words_nearby_decide(text, kinds):
    assert [s[0] for s in personal_spans(text)] == kinds


def test_words_change_scores():
    score = lambda text: personal_spans(text)[0][3]
    assert score("visa 4111 1111 1111 1111") > score("4111 1111 1111 1111") > score("isbn 4111 1111 1111 1111")


@pytest.mark.parametrize("run", ["a", "1", "1.", "1-", "+1", "a@", "a.", "(0) ", "AB12 ", "@", "1 "])
def test_long_runs_take_time_in_proportion(run):
    started = time.process_time()
    personal_spans(run * 200_000)
    assert time.process_time() - started < 10


def test_query_over_odd_rows(spark, tmp_path):
    texts = ["", None, "ä 😀 a.b@c.example 1.2.3.4", "4111-1111-1111-1111 +1 (555) 010-9999", "x", "x"]
    rows = [(k if k < 5 else None, t, "spans", 1.0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == 6
    for doc_id, text in zip([0, 1, 2, 3, 4, None], texts):
        plain = plain_spans(text or "")
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in plain)
        row = found[doc_id]
        assert (row.base_sha256, row.spans) == (hashlib.sha256(joined.encode()).hexdigest(), joined)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in plain) for kind in PLAIN]
    assert find_personal_data(docs.limit(0)).count() == 0
