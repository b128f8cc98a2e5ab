"""Brute-force Python versions of the parsing rules, used as test oracles.

They read every line with Python's own ``json`` and ``ast`` parsers, which
accept exactly the two record styles, and apply the scalar rules one value at
a time.
"""

from __future__ import annotations

import ast
import json
import re

PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
PLAIN_INTEGER = re.compile(r"^[+-]?[0-9]+$")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def parse_line(line: str):
    """The record as a dict, or None when the line is not a record in either style."""
    if line is None or not line.lstrip().startswith("{"):
        return None
    try:
        value = json.loads(line)
    except Exception:
        try:
            value = ast.literal_eval(line)
        except Exception:
            return None
    return value if isinstance(value, dict) else None


def text_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return None


def price_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and PLAIN_DECIMAL.match(v):
        return float(v)
    return None


def integer_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and PLAIN_INTEGER.match(v):
        return int(v)
    return None


def category_paths(rec):
    cats = rec.get("categories")
    if not isinstance(cats, list):
        return None
    return [[n for n in p if n is not None] for p in cats if isinstance(p, list)]


def link_list(rec, name):
    rel = rec.get("related")
    if not isinstance(rel, dict):
        return None
    v = rel.get(name)
    return v if isinstance(v, list) else None


def strip(s):
    return None if s is None else s.strip(WS)


def records(lines):
    """(line, created_at, record) for lines that are records with a string asin."""
    out = []
    for line, created in lines:
        rec = parse_line(line)
        if rec is not None and isinstance(rec.get("asin"), str):
            out.append((line, created, rec))
    return out
