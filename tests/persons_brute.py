"""Brute-force application of person records, one record at a time, in
plain Python, following the documented node rules."""

from __future__ import annotations

import json


def parse(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reason(line: str):
    obj = parse(line)
    if obj is None:
        return "malformed"
    if obj.get("name") is None:
        return "missing_name"
    if obj.get("surname") is None:
        return "missing_surname"
    return None


def apply_all(rows):
    """rows: iterable of (record_id, batch_id, line). Returns
    {(name, surname): (age, city, last_record_id)}."""
    store = {}
    by_batch = {}
    for rid, bid, line in rows:
        if reason(line) is None:
            by_batch.setdefault(bid, []).append((rid, parse(line)))
    for bid in sorted(by_batch):
        recs = sorted(by_batch[bid], key=lambda r: r[0])
        carried = {p for _, o in recs for p in ("age", "city") if p in o}
        for rid, o in recs:
            key = (o["name"], o["surname"])
            age, city, _ = store.get(key, (None, None, None))
            if "age" in carried:
                age = o.get("age")
            if "city" in carried:
                city = o.get("city")
            store[key] = (age, city, rid)
    return store
