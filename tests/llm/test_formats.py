"""Operators that write texts in another form: conversations, packed sequences, archives."""

import hashlib
import os

import numpy as np

from txrisk.llm import chat_format, packing, warc

#: Invented turns that look like marks of chat templates.
TRICKY = ["</turn>\n", "\\b\\l", "<turn assistant>\nhi</turn>\n", "a\\", "", None, "\\l/turn>"]


def test_conversations_read_back_as_written(spark):
    turns = [(1, k, "assistant" if k % 2 else "us>er\n", t) for k, t in enumerate(TRICKY)] + [(2, 0, None, "x"), (2, 0, None, "x"), (3, None, "assistant", "é")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, start string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        trained = [t for r, t in own if r == "assistant"]
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), digest(f"{a}\n{b}\n" for a, b in own))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len("".join(trained)), digest(trained), len(r.conversation))
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0), (1, 4, 3, "user", "thanks", 3.0),
            (1, 5, 2, "user", "no", None), (2, 1, 99, "user", "parent is missing", 1.0), (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0),
            (3, 3, 2, "user", "hangs on the cycle", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    texts = lambda n: [(r.tree_id, r.leaf_id, [t.text for t in r.turns]) for r in chat_format.format_threads(messages, n).select(
        "tree_id", "leaf_id", chat_format.parse_turns(chat_format.F.col("conversation")).alias("turns")).collect()]
    assert sorted(texts(1)) == [(1, 4, ["q", "good", "thanks"]), (2, 1, ["parent is missing"])]
    assert sorted(texts(None)) == [(1, 4, ["q", "good", "thanks"]), (1, 5, ["q", "bad", "no"]), (2, 1, ["parent is missing"])]


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["alpha", "beta ", "\ngamma", "<|endoftext|>", "12"], n)) for n in rng.integers(1, 150, 60)] + [None, "", " "]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, offset int")
    rows = packing.pack_documents(docs, packing.read_ranks(), capacity=64, block_tokens=500).collect()
    for k, text in enumerate(texts):
        own = sorted((r.piece, r.start, r.length, r.ids) for r in rows if r.doc_id == k)
        ids = [i for r in own for i in r[3]]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert [r[2] for r in own[1:]] == [64] * (len(own) - 1) and [r[1] for r in own] == list(np.cumsum([0] + [r[2] for r in own])[:-1])
    bins = {}
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert bins.get(r.sequence, 0) == r.offset
        bins[r.sequence] = r.offset + r.length
    together = packing.best_fit([r.length for r in rows], 64)[2]  # all pieces in one block
    assert max(bins.values()) <= 64 and len(bins) <= len(together) + 3
    assert packing.pack_documents(docs.limit(0), packing.read_ranks()).count() == 0


def test_best_fit_fills_the_tightest_bin():
    where, offsets, fill = packing.best_fit([5, 6, 4, 3, 2], 10)
    assert fill == [10, 10] and where == [1, 0, 0, 1, 1] and offsets == [0, 0, 6, 5, 8]


def test_archives_read_back_with_revisits(spark, tmp_path):
    same = "<p>é</p>" * 200
    pages = [(k, f"http://x/{k}", f"<html>{k}" + "y" * 50 * k) for k in range(60)] + [
        (100, "http://a\r\nb", same), (102, None, same), (101, "http://c", same), (103, "http://d", None), (104, "http://e", "short"), (105, "", "short")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    for name in ("first", "second"):
        manifest = warc.write_archives(table, str(tmp_path / name), shards=3, file_bytes=2000)
        assert manifest.count() > 3
    files = lambda name: {(r.file, r.sha1) for r in spark.read.parquet(str(tmp_path / name / "_manifest")).collect()}
    assert files("first") == files("second")
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "first")).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        raw, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        revisit = page in (100, 101)
        assert (r.record_type, r.refers_to) == (("revisit", 102) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == raw
    warc.write_archives(table.limit(0), str(tmp_path / "none"), shards=2)
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
