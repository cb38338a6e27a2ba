"""Brute-force reading of dump lines with Python's csv module, following the
documented rules, to check the Spark parsing against."""

from __future__ import annotations

import csv
import re

INT_TEXT = re.compile(r"-?[0-9]+")
NUMBER_POS = (0, 1, 3, 4)


def record(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def cells(rec: str) -> list[str | None]:
    raw = next(csv.reader([rec]))
    return raw


def as_int(cell):
    if cell is None or not INT_TEXT.fullmatch(cell):
        return None
    v = int(cell)
    return v if -(2**31) <= v < 2**31 else None


def typed(line: str):
    rec = record(line)
    if rec == "":
        return None
    cs = cells(rec)
    cs = (cs + [None] * 6)[:6]
    cs = [None if c == "" else c for c in cs]
    return (as_int(cs[0]), as_int(cs[1]), cs[2], as_int(cs[3]), as_int(cs[4]), cs[5])


def problem(line: str):
    rec = record(line)
    if rec == "":
        return "blank"
    cs = cells(rec)
    if len(cs) != 6:
        return "cell_count"
    for i in NUMBER_POS:
        if cs[i] != "" and as_int(cs[i]) is None:
            return "bad_number"
    return None
