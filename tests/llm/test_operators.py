"""The text operators against plain versions of what they must find, on small
rows built here. All texts, passwords and keys are made up for the tests."""

import base64
import gzip
import random
import re
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
import xxhash

from lodestar.llm import (
    decontamination, fm_index, license_scan, main_text, mixing, nearest, repeats, secret_scan, simhash, suffix_levels, toxicity,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT, score DOUBLE, spans STRING, row STRING"
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(seed=3):
    """Texts with copies, near copies, shared passages, runs of one word, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéÉñ", k=rng.randint(2, 6)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(2)]
    texts = [" ".join(word() for _ in range(rng.choice([2, 30, 150]))) for _ in range(25)]
    texts += [f"{texts[i]} {shared[i % 2]} {texts[-i - 1]}" for i in range(8)]
    texts += [texts[30], texts[30], texts[31].replace("a", "b", 1), "same " * 200, "same " * 90, None, "", " \t\n", "a", "x" * 5000]
    return texts


def frame(spark, texts, first=0):
    rows = [(first + i, t, f"s{i % 4}" if i % 9 else None, len(t or ""), 0.5, "other", "other") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "without an id", None, None, None, None, None)] if rows else [], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, corpus()).persist()


def repeated(units, length):
    seen = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        mark = [False] * len(u)
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i : i + length])] > 1:
                mark[i : i + length] = [True] * length
        out.append(mark)
    return out


@pytest.mark.parametrize("batch", [repeats.BATCH, 300, 0])
@pytest.mark.parametrize("operator, length, split, join", [
    (suffix_levels, 50, lambda t: [bytes([b]) for b in t], b""), (fm_index, 8, bytes.split, b" "),
])
def test_repeats_are_removed_exactly(docs, monkeypatch, operator, length, split, join, batch):
    monkeypatch.setattr(repeats, "BATCH", batch)  # small ones file crowded anchors again
    rows = docs.select("doc_id", "text").collect()
    units = [split((r.text or "").encode()) for r in rows]
    want = Counter(
        (r.doc_id, len(u), sum(m), join.join(x for x, gone in zip(u, m) if not gone)) for r, u, m in zip(rows, units, repeated(units, length))
    )
    got = operator.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r[1], r.n_removed, r.kept if isinstance(r.kept, (bytes, bytearray)) else r.kept.encode()) for r in got) == want


def test_suffix_levels_find_the_same_in_any_number_of_batches(monkeypatch):
    rng = np.random.default_rng(1)
    pieces = [rng.integers(97, 99, 300).astype(np.uint8) for _ in range(6)]
    want = repeated([p.tolist() for p in pieces], 14)
    for block in (7, 64, 10_000):
        monkeypatch.setattr(suffix_levels, "BLOCK", block)
        for piece, flags, mark in zip(pieces, suffix_levels.match_bytes(pieces, 14), want):
            cover = np.zeros(len(piece), bool)
            for i in np.flatnonzero(flags):
                cover[i : i + 14] = True
            assert cover.tolist() == mark


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(prints, most=3):
    root = {p: p for p in prints}
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= most and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {p: new if r == old else r for p, r in root.items()}
    return root


def test_near_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in rows]
    root = linked(prints)
    first = {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            first[root[p]] = min(first.get(root[p], r.doc_id), r.doc_id)
    want = Counter((r.doc_id, f"{p:016x}", first.get(root[p])) for r, p in zip(rows, prints))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(first.values()))


def test_trie_join_finds_the_components_of_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 64, 12, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 48, (12, 30, 4), dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    prints = np.unique(centres[:, None] ^ flips)
    got = simhash.trie_links(prints, 16, 3)
    root = linked(list(map(int, prints)))
    same = lambda labels: {frozenset(np.flatnonzero(np.array(labels) == x)) for x in set(labels)}
    assert same(got.tolist()) == same([root[int(p)] for p in prints])


def test_benchmark_overlap(spark, docs):
    texts = corpus()
    words = [PLAIN.findall((t or "").translate(ASCII_LOWER)) for t in texts]
    items = [(1, " ".join(words[25][20:80])), (2, "Nothing like it, " * 5), (10, " ".join(words[3][:2])), (3, ""), (4, None), (1, "a")]
    found = decontamination.overlap(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    windows = {}
    for item, text in items:
        w = PLAIN.findall((text or "").translate(ASCII_LOWER))
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    assert set(docs.columns) <= set(found.columns)
    for r in found.collect():
        w = PLAIN.findall((r.text or "").translate(ASCII_LOWER))
        hits = [(i, n) for n in {len(x) for x in windows} for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows]
        n_hit = len({j for i, n in hits for j in range(i, i + n)})
        ids = sorted(set().union(*[windows[tuple(w[i : i + n])] for i, n in hits]))
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == (len(w), n_hit, ids, 0 < n_hit and 20 * n_hit >= len(w))


def test_items_that_share_a_prompt(spark):
    prompt = " ".join(f"p{i}" for i in range(20))
    items = [(i, f"{prompt} own{i} " + " ".join(f"x{i}y{j}" for j in range(15))) for i in range(60)]
    texts = [f"so {prompt} ends", f"{items[7][1]} and on", "p1 p2 p3", None]
    docs = spark.createDataFrame([(None if i == 1 else 5, t, "kept") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, _words STRING")
    found = decontamination.overlap(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert found.columns == ["doc_id", "text", "_words", "n_words", "n_hit", "item_ids", "contaminated"]
    everyone = sorted(str(i) for i, _ in items)
    got = {r.text: (r._words, r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {
        texts[0]: ("kept", 22, 20, everyone), texts[1]: ("kept", 38, 36, everyone), texts[2]: ("kept", 3, 0, []), None: ("kept", 0, 0, []),
    }


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=str)
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert sum(own[0].target for own in by.values()) == pytest.approx(total)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
        assert all(r.taken <= 3 * r.size for r in own)


def test_secrets_in_layers():
    secret = "password=hunter22x"
    coded = base64.b64encode(f"see {secret} there".encode()).decode()
    zipped = base64.b64encode(gzip.compress(f"deep {coded}".encode())).decode()
    text = f"Token: abc12 TOKEN = 'abc123' {coded} and {zipped} and {quote(secret, safe='')} AKIA{'Q' * 16}"
    base, spans = secret_scan.all_spans(text)
    assert [text[a:b] for _, a, b in base] == ["TOKEN = 'abc123", f"AKIA{'Q' * 16}"]
    assert {text[a:b] for _, a, b in set(spans) - set(base)} == {coded, zipped, quote(secret, safe="")}
    assert "hunter" not in secret_scan.redacted(text, spans) and coded not in secret_scan.redacted(text, spans)
    assert secret_scan.all_spans("") == ([], []) and secret_scan.redacted("clean", []) == "clean"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("before, after", [("", ""), ("key: ", "\nThe end."), ("-----BEGIN DATA-----\n", "\n-----END DATA-----"), ("documentation\n", " and on")])
def test_secrets_in_wrapped_base64(pack, before, after):
    # a made-up password that the end of the first line splits
    clear = "".join(random.Random(1).choices("abcdefgh ", k=49)) + " password=hunter22x " + "".join(random.Random(2).choices("abcdefgh ", k=90))
    for end in ("\n", "\r\n"):
        coded = base64.encodebytes(pack(clear.encode())).decode().strip().replace("\n", end)
        text = before + coded + after
        spans = secret_scan.all_spans(text)[1]
        assert coded in {text[a:b] for _, a, b in spans}
        assert secret_scan.redacted(text, spans) == f"{before}[secret]{after}"


def test_secrets_among_other_characters():
    # made-up passwords beside escapes and bytes that are not UTF-8 text
    masked = lambda text: secret_scan.redacted(text, secret_scan.all_spans(text)[1])
    assert masked("q=caf%E9&next=password%3Dhunter22x&b=%20c") == "q=caf%E9&next=[secret]&b=%20c"
    assert masked("password=hunter22x,clean%20text") == "[secret],clean%20text"
    assert masked(r"caf\u00e9,password\u003dhunter22x,\x41") == r"caf\u00e9,[secret],\x41"
    assert masked("a%20" + quote(r"b,password\x3dhunter22x,c")) == "a%20b%2C[secret]%2Cc"
    for code in ("utf-8-sig", "utf-16", "utf-16-le"):
        assert masked(f"a {base64.b64encode('password=hunter22x é'.encode(code)).decode()} b") == "a [secret] b"
    assert masked(f"a {base64.b64encode(bytes(range(128, 256)) + b' password=hunter22x').decode()} b") == "a [secret] b"


def test_licences():
    got = license_scan.scan_text(b"x CC-BY. Licensed under the Apache License, Version 2.0; all rights RESERVED all rights")
    assert (got["n_words"], got["n_base"], got["first_word"], got["last_word"]) == (16, 2, 1, 11)
    assert (got["base_labels"], got["labels"], got["score"]) == (["cc-by", "reserved"], ["apache-2.0", "cc-by", "reserved"], 1.0)
    assert license_scan.scan_text(None)["score"] == 0 and license_scan.scan_text(b"the software of all")["labels"] == []
    mit = next(t for label, t in license_scan.TEMPLATES if label == "mit").replace("free of charge", "gratis")
    assert license_scan.scan_text(mit.encode())["labels"] == ["mit"]
    n = len(license_scan.words(mit.encode()))
    spans = license_scan.scan_text(f"{mit}\n{mit} and other words {mit}".encode())["spans"]
    assert [s["label"] for s in spans] == ["mit"] * 3 and [s["start"] // n for s in spans] == [0, 1, 2]


@pytest.mark.parametrize("article", ["article", "div"])
def test_main_text(article):
    parts = "".join(f"<p>Part {i} of a <b>long</b>er tale &amp; more,<br>told\n  slowly and at length.</p>" for i in range(6))
    page = (
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy</div>'
        f'<{article}><h1>Head</h1>{parts}</{article}><div id="comments"><p>First!</p></div><form>Name</form><footer>F</footer>'
    )
    assert main_text.main_text(page) == " ".join(["Head", *(f"Part {i} of a longer tale & more, told slowly and at length." for i in range(6))])
    assert [main_text.main_text(x) for x in (None, "", "<nav>x</nav>", "<p>a<p>b")] == ["", "", "", "a b"]


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div id="page" class="no-header"', "form"])
def test_main_text_in_a_wrapper_named_like_other_parts(wrapper, article):
    parts = "".join(f"<p>Part {i} of a longer tale, told slowly and at length.</p>" for i in range(6))
    around = '<div class="sidebar"><a href=/>Home</a></div><div class="comments"><p>First!</p></div>'
    page = f"<body><{wrapper}><{article}>{parts}</{article}>{around}</{wrapper.split()[0]}><div class=ad>Buy</div>"
    assert main_text.main_text(page) == " ".join(f"Part {i} of a longer tale, told slowly and at length." for i in range(6))


TALE = "".join(f"<p>Part {i} of a longer tale, told slowly and at length.</p>" for i in range(6))
PLAIN_TALE = " ".join(f"Part {i} of a longer tale, told slowly and at length." for i in range(6))


@pytest.mark.parametrize("page, text", [
    (f'<article><header class="entry-header"><h1>Head</h1></header>{TALE}</article>', f"Head {PLAIN_TALE}"),
    (f'<article><div class="post-header"><h1>Head</h1></div>{TALE}</article>', f"Head {PLAIN_TALE}"),
    (f'<article>{TALE}<p class="notice">Mind the gap.</p><section id="social-history"><p>Once.</p></section></article>', f"{PLAIN_TALE} Mind the gap. Once."),
    (f'<article>{TALE}<div class="social"><a href=a>Send</a> <a href=b>Like</a></div><div class="ad">Buy</div></article>', PLAIN_TALE),
    (f"<main><h1>Head</h1><article>{TALE}</article><div><a href=/>More</a></div><h2>Other tales</h2></main>", f"Head {PLAIN_TALE}"),
    (f'<div class="post">{TALE}</div><div class="comments">{TALE.replace("tale", "comment") * 3}</div>', PLAIN_TALE),
    (f'<div class="comments">{TALE}</div><footer>F</footer><p>(c) Us</p>', PLAIN_TALE),
    (f"<![foo bar]><article>{TALE}<![CDATA[x]]></article><!whatever><![if", PLAIN_TALE),
])
def test_parts_of_articles_and_comments(page, text):
    assert main_text.main_text(f"<body>{page}") == text


def test_texts_that_are_not_valid_utf8(spark):
    # a made-up password among broken bytes
    rows = [(1, bytearray(b"<article>vile \xff caf\xe9 password=hunter22x</article>")), (2, None), (3, bytearray(b"clean words"))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text BINARY").selectExpr("doc_id", "CAST(text AS STRING) AS text")
    kept = secret_scan.redact(docs).where("doc_id = 1").selectExpr("CAST(text AS BINARY) AS b").first().b
    assert bytes(kept) == b"<article>vile \xff caf\xe9 [secret]</article>"
    assert docs.select(main_text.extract("text").alias("t")).first().t == "vile \ufffd caf\ufffd password=hunter22x"
    assert docs.select(secret_scan.scan().alias("s")).first().s.base[0].start == 21
    model = toxicity.SeverityModel({"vile": 9.0}, (2.0,))
    assert [r.doc_id for r in toxicity.without_toxic(docs, model).collect()] == [2, 3]
    for operator in (fm_index, suffix_levels):
        assert operator.remove_repeats(docs, 3).count() == 3


def test_secrets_in_long_chains_and_large_archives(monkeypatch):
    # a made-up password
    chained = "%" + "25" * 50_000 + "3D"
    assert secret_scan.redacted(f"password{chained}hunter22x", secret_scan.all_spans(f"password{chained}hunter22x")[1]) == "[secret]"
    monkeypatch.setattr(secret_scan, "PIECE", 64)
    monkeypatch.setattr(secret_scan, "SHARED", 40)
    for before in range(0, 130, 7):
        coded = base64.b64encode(gzip.compress(b"." * before + b" password=hunter22x " + b"," * 200)).decode()
        assert secret_scan.all_spans(coded) == ([], [("assign", 0, len(coded))])


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 8)).astype(np.float32)
    x[50:60] = x[50]
    odd = [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), leaf_rows=32).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True).astype(float)
    hits = 0
    for q in range(0, 400, 50):
        close = np.round(unit @ unit[q], 12)
        close[q] = -2
        hits += len(set(got[q]) & set(np.lexsort((np.arange(400), -close))[:5].tolist()))
    assert sorted(got) == list(range(0, 400, 50)) and hits >= 36 and got[50] == [51, 52, 53, 54, 55]


def test_neighbours_among_many_vectors_of_one_direction(spark):
    # powers of two keep the cosine the same to the last bit
    x = np.random.default_rng(8).standard_normal((40, 8))
    rows = [(i, (x[0] * 2.0 ** (i % 50 - 25)).tolist()) for i in range(600)] + [(1000 + i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), leaf_rows=16).orderBy("query_id", "rank").collect()
    for query in (0, 100, 500, 1000):
        assert [r.vec_id for r in got if r.query_id == query] == [i for i in range(6) if i != query][:5]


@pytest.mark.parametrize("group", [nearest.GROUP, 20])
def test_neighbours_are_found_among_many_leaves(spark, monkeypatch, group):
    monkeypatch.setattr(nearest, "GROUP", group)  # a small one deals the queries of a leaf to several tasks
    x = np.random.default_rng(6).standard_normal((3000, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit[::50] @ unit.T
    close[np.arange(60), np.arange(0, 3000, 50)] = -2
    want = {(50 * q, int(v)) for q, row in enumerate(np.argsort(-close, axis=1)[:, :5]) for v in row}
    got = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), trees=2, leaf_rows=4).collect()
    assert len(got) == 300 and len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * 300


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    clean, bad = ["w" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)], ["vile", "nasty", "foul"]
    texts = [" ".join(rng.choices(clean, k=40) + (rng.choices(bad, k=1 + i % 4) if i % 5 == 0 else [])) for i in range(600)]
    docs = frame(spark, texts)
    model = toxicity.fit_severity(docs, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id BIGINT, toxic INT"))
    rows = [r for r in toxicity.score(docs, model).collect() if r.doc_id is not None and r.doc_id >= 300]
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in rows) >= 0.98 * len(rows)
    assert list(model.thresholds) == sorted(model.thresholds)
    none = toxicity.fit_severity(docs, spark.createDataFrame([(1, 0)], "doc_id BIGINT, toxic INT"))
    assert toxicity.without_toxic(docs, none).count() == docs.count()


def test_empty_tables(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    frames = [
        suffix_levels.remove_repeats(none), fm_index.remove_repeats(none), simhash.near_duplicates(none), mixing.mix(none), mixing.mixed(none),
        decontamination.overlap(none, items), secret_scan.redact(none), none.select(license_scan.scan()), none.select(main_text.extract("text")),
        nearest.nearest(vectors, vectors), toxicity.score(none, toxicity.fit_severity(none, spark.createDataFrame([], "doc_id BIGINT, toxic INT"))),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
