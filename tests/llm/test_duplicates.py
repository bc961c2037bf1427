"""Operators that look for shared text: SimHash groups, repeated strings and passages, benchmark leaks."""

import numpy as np
import pytest

from txrisk.llm import decontaminate, simhash, substring_dedup, suffix_dedup
from txrisk.operators.components import connected_components


def invented_words(rng, n, size=3000):
    """Made-up words from a vocabulary of random letters."""
    letters = np.random.default_rng(99).choice(list("abcdefghijklmnopqrstuvwxyz"), (size, 7))
    return [("".join(letters[k]))[:3 + k % 5] for k in rng.integers(0, size, n)]


def least_reachable(ids, near):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_fingerprint_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    bits = base[rng.integers(0, 40, 600)]
    for _ in range(3):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    bits = np.unique(bits)
    table = spark.createDataFrame([(k, int(b)) for k, b in enumerate(bits.view(np.int64))], "doc_id long, bits long")
    near = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4)) if a < b]
    expected = least_reachable(range(len(bits)), near)
    for node_rows in (20_000, 20):  # small nodes, and large ones in parts
        found = {r.node: r.component for r in connected_components(simhash.near_links(table, node_rows=node_rows)).collect()}
        assert {k: found.get(k, k) for k in expected} == expected
    assert list(simhash.link_node(bits, 4)) == [expected[k] for k in range(len(bits))]
    with pytest.raises(ValueError):
        simhash.near_links(table, max_bits=5)


def test_near_duplicates_of_odd_texts(spark):
    rng = np.random.default_rng(2)
    words = invented_words(rng, 400)
    rows = [(5, " ".join(words)), (3, "\n".join(words).upper()), (9, " ".join(words[:200] + ["new"] + words[200:])), (4, None), (8, ""),
            (6, " \t"), (7, " ".join(invented_words(rng, 400))), (5, " ".join(words))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bits string")
    groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(groups) == [(3, 3), (4, 4), (5, 3), (5, 3), (6, 4), (7, 7), (8, 4), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("nullif(doc_id, 7) doc_id", "text").where("doc_id is null or doc_id in (3, 5)")
    again = nameless.unionByName(nameless.where("doc_id = 3").selectExpr("cast(null as long) doc_id", "text"))
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(again).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]


def without_repeats(texts, length):
    """Each text without every byte of a ``length``-byte string that starts at two places."""
    raw = [t.encode() for t in texts]
    seen = {}
    for r in raw:
        for k in range(len(r) - length + 1):
            seen[r[k:k + length]] = seen.get(r[k:k + length], 0) + 1
    for r in raw:
        gone = {k + j for k in range(len(r) - length + 1) if seen[r[k:k + length]] > 1 for j in range(length)}
        yield bytes(b for k, b in enumerate(r) if k not in gone)


@pytest.mark.parametrize("group_rows", [20_000, 5])
def test_repeated_bytes_match_all_strings(spark, group_rows):
    rng = np.random.default_rng(0)
    letters = lambda n: "".join(rng.choice(list("abcdefgé"), n))
    shared = letters(130)
    texts = [letters(rng.integers(0, 90)) + shared[rng.integers(0, 40):] + letters(rng.integers(0, 90)) for _ in range(40)]
    texts += ["ab" * 100, "xyz" * 60, letters(80) * 2, "", shared, shared, letters(500)]
    table = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = {r.row: bytes(r.kept) for r in suffix_dedup.cut_repeats(table, 64, group_rows).collect()}
    for k, expected in enumerate(without_repeats(texts, 64)):
        assert found.get(k, texts[k].encode()) == expected
    assert suffix_dedup.cut_repeats(table.limit(0), 64).count() == 0


def test_a_repeated_passage_stays_once(spark):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(invented_words(rng, n))
    passage, short = text(60), "Licensed to everyone who reads this line."
    rows = [(k, f"{text(50 + k)}\n{passage if k % 2 else short}\n{text(80)}") for k in range(8)]
    rows += [(20, None), (21, ""), (22, rows[0][1]), (23, "é" * 700)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, removed_spans string")
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for k in (0, 1, 2, 4, 6, 20, 21):  # first places, and texts that share a short line only
        assert found[k].text == dict(rows)[k] and found[k].removed_spans is None
    for k in (3, 5, 7):
        gone = len(dict(rows)[k]) - len(found[k].text)
        assert 0.6 * len(passage) <= gone <= len(passage) + 2
        assert found[k].text.startswith(dict(rows)[k][:200]) and found[k].text.endswith(dict(rows)[k][-300:])
    assert found[22].text == ""
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_every_repeated_passage_goes_whole(spark):
    rng = np.random.default_rng(21)
    text = lambda n: " ".join(invented_words(rng, n))
    passages = [text(60)[:230 + k % 70] for k in range(400)]
    rows = [(k, f"{text(30)} <{k}>{p}<{k}> {text(30)}") for k, p in enumerate(passages)]
    rows += [(k + 1000, f"{text(30)} ({k}){p}({k}) {text(30)}") for k, p in enumerate(passages)]
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert found[k] == rows[k][1]
        assert found[k + 1000] == rows[k + 400][1].replace(passage, "")


def without_earlier_passages(texts, length):
    """Each text without every character of a ``length``-character string that also starts at an earlier place."""
    seen = set()
    for text in texts:
        gone = set()
        for k in range(len(text) - length + 1):
            if text[k:k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(text[k:k + length])
        yield "".join(c for k, c in enumerate(text) if k not in gone)


def test_repeated_passages_match_all_strings(spark):
    rng = np.random.default_rng(31)
    letters = lambda n: "".join(rng.choice(list("abcdefgh ijklmnopé"), n))
    passages = [letters(n) for n in range(90, 250, 2)] + [letters(30_000)]
    marks = map(chr, range(0x4E00, 0x9000))  # no two places continue a passage alike
    framed = lambda k: f"{next(marks)}{passages[k]}{next(marks)}"
    texts = [letters(rng.integers(0, 200)) + framed(k) + letters(rng.integers(0, 200)) + framed(k - 7) + letters(rng.integers(0, 90))
             for k in rng.permutation(np.repeat(np.arange(len(passages)), 3))]
    texts += [framed(50) + letters(40) + framed(50), letters(500)]
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == dict(enumerate(without_earlier_passages(texts, substring_dedup.MIN_RUN)))


def test_known_phrases_in_a_new_order_stay(spark):
    rng = np.random.default_rng(22)
    phrases = [" ".join(invented_words(rng, 16))[:90] for _ in range(12)]
    rows = [(k, f"{' '.join(invented_words(rng, 40))} {p} {' '.join(invented_words(rng, 40))}") for k, p in enumerate(phrases)]
    rows.append((50, " ".join(phrases)))
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows)


def test_texts_that_share_an_id_lose_only_their_own_passages(spark):
    rng = np.random.default_rng(23)
    text = lambda n: " ".join(invented_words(rng, n))
    passage, other = text(60), text(150)
    rows = [(1, passage), (2, f"{text(40)} {passage}"), (2, other), (3, "=" * 900), (4, "=" * 900)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {passage, other} < {r.text for r in found} and rows[1][1] not in {r.text for r in found}
    assert [r.text for r in found if r.doc_id == 4] == [""]


def test_texts_without_an_id_lose_only_their_own_passages(spark):
    rng = np.random.default_rng(14)
    text = lambda n: " ".join(invented_words(rng, n))
    passage, own, first = text(60), text(150), text(90)
    rows = [(None, f"{text(40)} {passage}"), (-1, own), (4, passage), (None, first), (None, None)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.text for r in found}
    assert len(found) == 5 and {own, passage, first, None} < texts and rows[0][1] not in texts


def test_chunk_borders_move_with_the_text():
    rng = np.random.default_rng(6)
    text = " ".join(invented_words(rng, 500)).encode()

    def chunks(raw):
        ends = substring_dedup.chunk_ends(np.frombuffer(raw, dtype=np.uint8))
        return {raw[a:b] for a, b in zip([0, *ends], ends)}

    same = chunks(text) & chunks(b"inserted " + text)
    assert sum(map(len, same)) > 0.95 * len(text)
    state, slow = 0, []
    for byte in text[:300]:
        state = ((state << 1) + int(substring_dedup.GEAR[byte])) & 0xFFFF
        slow.append(state)
    assert slow == substring_dedup.gear_hash(np.frombuffer(text[:300], dtype=np.uint8)).tolist()


def test_edited_copies_of_items_are_leaks(spark):
    rng = np.random.default_rng(7)
    items = [(k, " ".join(invented_words(rng, 40))) for k in range(6)] + [(6, "only three words"), (7, None), (8, "...")]
    edited = items[1][1].split()
    edited[5], edited[22] = "other", "changed"
    del edited[12]
    filler = lambda: " ".join(invented_words(rng, 120))
    docs = [(0, f"{filler()} {items[0][1].upper()}. {filler()}"), (1, f"{filler()} {' '.join(edited)} {filler()}"), (2, filler()),
            (3, None), (4, ""), (5, "Only, three words!"), (6, f"{filler()} {' '.join(items[2][1].split()[:8])} {filler()}"),
            (7, f"{items[3][1]} {filler()} {items[4][1]}")]
    found = decontaminate.find_leaks(spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 6), (7, 3), (7, 4)}
    scores = {r.doc_id: r.score for r in found}
    assert scores[0] == 1 and 0.7 < scores[1] < 1
    assert next(r.last_word for r in found if r.doc_id == 0) == 159
    shared = [(None, items[0][1]), (5, items[3][1]), (5, items[4][1]), (5, items[4][1])]
    found = decontaminate.find_leaks(spark.createDataFrame([*docs, (None, docs[0][1])], "doc_id long, text string"),
                                     spark.createDataFrame(shared, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, None), (None, None), (7, 5)} and len(found) == 3


def test_quotes_of_a_part_of_an_item_are_leaks(spark):
    rng = np.random.default_rng(24)
    text = lambda n: invented_words(rng, n)
    items = [text(38), text(300), text(40), text(60)]
    replaced = [w if k % 10 not in (6, 7, 9) else "other" for k, w in enumerate(items[2])]
    quotes = [items[0][10:28], items[1][100:240], replaced, items[3][:9]]
    docs = [(k, " ".join([*text(80), *q, *text(80)])) for k, q in enumerate(quotes)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert all(r.score < 0.5 for r in found)


def test_very_long_items_and_larger_collections(spark):
    rng = np.random.default_rng(25)
    text = lambda n: invented_words(rng, n)
    items = [text(20_000), text(30), text(30)]
    docs = [(0, " ".join([*text(50), *items[0][:9000], *text(50)])), (1, " ".join([*text(3000), *items[1], *text(3000)])), (2, " ".join(text(4000)))]
    # of the third item every other word is replaced but for five in a row
    docs.append((3, " ".join(w if k % 2 or 10 <= k < 17 else "other" for k, w in enumerate(items[2]))))
    wanted = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, wanted).collect()}
    assert {(0, 0), (1, 1)} <= found and not {d for d, _ in found} & {2}
    short, copies = wanted.where("item_id > 0"), table.where("doc_id > 0").join(spark.range(20).withColumnRenamed("id", "copy"))
    again = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(copies.selectExpr("doc_id + 10 * copy doc_id", "text"), short).collect()}
    assert again == {(d + 10 * k, i) for d, i in found if i for k in range(20)}


def test_alignment_matches_a_plain_version():
    rng = np.random.default_rng(8)
    pairs = [(rng.integers(1, 6, rng.integers(1, 30)), rng.integers(1, 6, rng.integers(1, 20))) for _ in range(30)]
    best, _ = decontaminate.align([p for p, _ in pairs], [q for _, q in pairs])
    for (p, q), found in zip(pairs, best):
        table = np.zeros((len(q) + 1, len(p) + 1), dtype=int)
        for i in range(len(q)):
            for j in range(len(p)):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if q[i] == p[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert found == table.max()
