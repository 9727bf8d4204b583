"""Plain-Python readings of the contracts, used as brute-force references in tests."""

import json
from collections import Counter, defaultdict

import duckdb


class _Dup(ValueError):
    pass


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constants(_):
    raise ValueError("not JSON")


def parse(text):
    if text is None:
        return None
    t = text.strip()
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        obj = json.loads(t, object_pairs_hook=_no_dup, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def family(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "long"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "struct"


def canon(v):
    f = family(v)
    if f == "struct":
        return ("o", tuple(sorted((k, canon(x)) for k, x in v.items())))
    if f == "array":
        return ("a", tuple(canon(x) for x in v))
    if f == "double":
        return ("d", float(v))
    return (f, v)


def table(tables_dir, name):
    return duckdb.sql(f"SELECT * FROM '{tables_dir}/{name}.parquet'").fetchall()


def distinct_lines(tables_dir):
    lines = {}
    copies = Counter()
    for f, n, _at, text in table(tables_dir, "policy_items"):
        lines[(f, n)] = text
        copies[(f, n)] += 1
    return lines, copies


def key_text(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def ingest(tables_dir):
    """{(file, line): (policy_id, age_of_car, obj, status)}."""
    lines, _ = distinct_lines(tables_dir)
    out = {}
    groups = defaultdict(list)
    for lid, text in lines.items():
        obj = parse(text)
        if obj is None:
            out[lid] = (None, None, None, "rejected")
            continue
        pid, age = key_text(obj, "policy_id"), key_text(obj, "age_of_car")
        if not pid or not age:
            out[lid] = (pid, age, obj, "missing_key")
            continue
        out[lid] = (pid, age, obj, "valid")
        groups[(lid[0], pid, age)].append(lid)
    for ids in groups.values():
        if len(ids) > 1:
            for lid in ids:
                pid, age, obj, _ = out[lid]
                out[lid] = (pid, age, obj, "duplicate_key")
    return out


def crawl(tables_dir):
    lines, _ = distinct_lines(tables_dir)
    counts = Counter()
    for text in lines.values():
        obj = parse(text)
        if obj is None:
            continue
        for k, v in obj.items():
            f = family(v)
            if f:
                counts[(k, f)] += 1
    return counts
