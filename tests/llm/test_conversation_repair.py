"""Conversation repairs against every possible one. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from lodestar.llm import conversation_repair as cr

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, cost STRING, lines STRING"


def cheapest(rows):
    """Tries all edits of a few turns: cost, letters and repaired turns."""
    found, seen, faults = [], set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    gaps = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    for inserted in itertools.product(gaps, repeat=len(rows) + 1):
        if sum(map(len, inserted)) > 3:
            continue
        for edits in itertools.product(("D", "K", "user", "assistant"), repeat=len(rows)):
            cost, letters, lines = 0, "", []
            for extra, edit, row, fault in zip(inserted, (*edits, None), (*rows, None), (*faults, None)):
                lines += [(role, "") for role in extra]
                cost, letters = cost + 5 * len(extra), letters + "I" * len(extra)
                if row is None:
                    continue
                if edit != "D":
                    if fault in ("blank", "duplicate"):
                        break
                    lines.append((row[1] if edit == "K" else edit, row[2]))
                cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (edit != "D" and fault == "truncated")
                letters += edit if edit in "DK" else "R"
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                    found.append((cost, letters, lines))
    return min(found), faults


def random_turns(rng, n):
    texts = ["One. ", "Two!", "Three", "  ", "", "Four?\n"]
    rows = [(rng.choice([None, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "tool", "", "user"]), rng.choice(texts)) for _ in range(n)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(7)
    for n in (0, 1, 2, 3, 3, 3, 3) * 12:
        rows = random_turns(rng, n)
        (cost, letters, lines), faults = cheapest(rows)
        got = cr.whole(rows, True)
        assert (got["cost"], got["audit"]) == (cost, letters), rows
        assert [(x["role"], x["text"]) for x in got["lines"]] == lines
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_equal_hashes_do_not_mislead(monkeypatch):
    rng = random.Random(9)
    rows = random_turns(rng, 60)
    want = cr.whole(rows, False)
    monkeypatch.setattr(cr.Audit, "MODULUS", 3)
    assert cr.whole(rows, False) == want


@pytest.mark.parametrize("piece", [1, 4])
def test_long_conversations_are_mended_like_short_ones(spark, monkeypatch, piece):
    monkeypatch.setattr(cr, "PIECE", piece)
    rng = random.Random(3)
    rows = [(conv, *row, "x", None) for conv in (1, 2, 3, None) for row in random_turns(rng, rng.choice([3, 25]))]
    rows += [(4, None, None, None, None, None), (5, 1, "user", "Same.", "", ""), (5, 1, "user", "Same.", "", ""), (5, 9, "user", "Same.", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    key = lambda r: (r.conv_id is None, r.conv_id)
    short, lines = cr.repair(turns)
    long, long_lines = cr.repair(turns, longest=0)
    short = sorted(short.collect(), key=key)
    assert [r.asDict() for r in short] == [r.asDict() for r in sorted(long.select(short[0].__fields__).collect(), key=key)]
    by_conv = []
    for table in (lines, long_lines):
        kept = defaultdict(list)
        for r in sorted(table.collect(), key=lambda r: (r.place, r.position)):
            kept[r.conv_id].append(f"{r.role}:{r.text}")
        by_conv.append(kept)
    assert by_conv[0] == by_conv[1]
    for r in short:
        assert r.repaired_sha256 == hashlib.sha256("\n".join(by_conv[0].get(r.conv_id, [])).encode()).hexdigest()
    assert [r.gaps for r in short if r.conv_id in (4, 5)] == [0, 7]


def test_no_turns(spark):
    audits, turns = cr.repair(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == 0
