"""Brute-force reading of feed bodies with Python's json module, following
the documented flattening rules."""

from __future__ import annotations

import json


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def problem(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("CVE_Items"), list):
        return "no_items"
    if not doc["CVE_Items"]:
        return "empty_items"
    return None


def items(frame):
    """Rows: dict per item of valid files."""
    out = []
    for file_id, year, fetched, body in zip(frame.file_id, frame.feed_year, frame.fetchedAt, frame.body):
        if problem(body) not in (None, "empty_items"):
            continue
        for pos, it in enumerate(json.loads(body)["CVE_Items"]):
            dd = _get(it, "cve", "description", "description_data")
            v3 = _get(it, "impact", "baseMetricV3")
            out.append(
                dict(
                    file_id=int(file_id), feed_year=int(year), fetchedAt=fetched, item_pos=pos,
                    ID=_get(it, "cve", "CVE_data_meta", "ID"),
                    Description=_get(dd[0], "value") if dd else None,
                    baseScore=_get(v3, "cvssV3", "baseScore"),
                    baseSeverity=_get(v3, "cvssV3", "baseSeverity"),
                    exploitabilityScore=_get(v3, "exploitabilityScore"),
                    impactScore=_get(v3, "impactScore"),
                    has_v3=v3 is not None, has_cvss=_get(v3, "cvssV3") is not None,
                    langs=[_get(d, "lang") for d in (dd or [])],
                )
            )
    return out
