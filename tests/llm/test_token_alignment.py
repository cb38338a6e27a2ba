"""Token alignment against a plain version, with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lodestar.llm import token_alignment as ta

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

TEXTS = [
    "Plain words, then 12,345 numbers and it's done.\n\nNext  line\twith   gaps ", "café naïve 日本語 \U0001f600 ▁ x", "<s> and <|endoftext|> are text", " ",
    "", None, "internationalization " * 40, "a" * 3000, "café \U0001f600\U0001f680 Straße Жук", " leading space", "\r\n\x00\x07 odd", "Plain words, again and again, plain words.",
]


def plain_version(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, ta.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECES))
    letters = ta.byte_of_letter()
    documents, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(raw.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            documents.append(([], [], []))
            continue
        ends = [{sum(map(len, own[: i + 1])): i + 1 for i in range(len(own))} for own in (bytes_a, bytes_b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in shared)]
        groups = [(ids_a[i:i1], ids_b[j:j1]) for (i, j), (i1, j1) in zip(cuts, cuts[1:])]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        documents.append((ids_a, ids_b, groups))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    for i, (ids_a, ids_b, groups) in enumerate(documents):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield i, len(ids_a), len(ids_b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest


@pytest.mark.parametrize("most_shared", [ta.MOST_SHARED, 30])
def test_alignment_agrees_with_a_plain_version(spark, most_shared):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, links STRING, row INT")
    got = ta.align(docs, most_shared=most_shared).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == list(plain_version(TEXTS))


def test_forgetting_windows_changes_nothing(monkeypatch):
    texts = [t and t.encode() for t in TEXTS]
    want = [ta.aligner(None).align(t)[2] for t in texts]
    monkeypatch.setattr(ta, "REMEMBERED", 3)
    monkeypatch.setattr(ta, "LONGEST", 4)
    ta.aligner.cache_clear()
    assert [ta.aligner(None).align(t)[2] for t in texts] == want


def test_odd_rows(spark):
    broken = spark.createDataFrame([(None, bytearray(b"a \xff b")), (1, bytearray(b"a b")), (1, bytearray(b"a b"))], "doc_id BIGINT, text BINARY")
    got = ta.align(broken.selectExpr("doc_id", "CAST(text AS STRING) AS text")).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_links, r.count_sum) for r in got) == [(0, 0, 0, 0), (1, 2, 2, 4), (1, 2, 2, 4)]
    assert ta.align(broken.limit(0).selectExpr("doc_id", "CAST(text AS STRING) AS text")).count() == 0
