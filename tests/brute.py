"""Brute-force, row-by-row Python versions of the record rules and of the
queries built on them. They are slow and simple on purpose: the Spark jobs
are compared with them on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

# The five placeholder strings producers write for unknown values.
MARKERS = [
    "Image src error.",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "User Info Error",
    "No description available Story format",
    "No Title Data Available",
]
FIELDS = [
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]
INTS = {"index", "downloaded"}
SERVED = [
    "id_index", "title", "category", "unique_id", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]
VALUES = SERVED[1:]
DIGITS = re.compile(r"-?[0-9]+")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_object(text):
    """The parsed object when ``text`` is one JSON object without repeated
    names, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_constants)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def text_of(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def int32(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and DIGITS.fullmatch(v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def parsed_row(obj):
    """Served columns before placeholders are nulled."""
    if obj is None:
        return {c: None for c in SERVED}
    out = {}
    for c in SERVED:
        f = "index" if c == "id_index" else c
        v = obj.get(f)
        out[c] = int32(v) if f in INTS else text_of(v)
    return out


def cleaned_row(obj):
    row = parsed_row(obj)
    return {c: (None if isinstance(v, str) and v in MARKERS else v) for c, v in row.items()}


def decode(b):
    if b is None:
        return None
    return bytes(b).decode("utf-8", "replace")


def reasons(text):
    return reasons_of(strict_object(text))


def reasons_of(obj):
    if obj is None:
        return ["malformed"]
    out = set()
    for f in FIELDS:
        if f not in obj:
            out.add(f"missing:{f}")
            continue
        v = obj[f]
        if v is None:
            out.add(f"null:{f}")
        elif f in INTS:
            code = None
            if isinstance(v, bool):
                code = "type"
            elif isinstance(v, int):
                code = None if -(2**63) <= v < 2**63 else "range"
            elif isinstance(v, float):
                if math.isinf(v):
                    code = "range"
                elif v != math.floor(v):
                    code = "type"
                else:
                    code = None if -(2**63) <= int(v) < 2**63 else "range"
            elif isinstance(v, str):
                if DIGITS.fullmatch(v):
                    code = None if -(2**63) <= int(v) < 2**63 else "range"
                else:
                    code = "type"
            else:
                code = "type"
            if code:
                out.add(f"{code}:{f}")
        elif not isinstance(v, str):
            out.add(f"type:{f}")
    return sorted(out)


def coerced(obj):
    out = []
    for f in FIELDS:
        v = obj[f]
        if f in INTS:
            out.append(int(v))
        else:
            out.append(v)
    return out


class _Obj:
    def __init__(self, pairs):
        self.keys = [k for k, _ in pairs]


def body_problem(body):
    if body is None or body.strip(" \t\n\r\x0b\x0c") == "":
        return "empty"
    try:
        v = json.loads(body, object_pairs_hook=_Obj, parse_constant=_no_constants)
    except Exception:
        return "not_json"
    if isinstance(v, _Obj):
        return "repeated_name" if len(v.keys) != len(set(v.keys)) else None
    return "not_object"


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def repaired(text):
    """The object after repair of names that differ in ASCII case, numbers in text
    fields and booleans in integer fields."""
    obj = strict_object(text)
    out = dict(obj)
    for f in FIELDS:
        like = [k for k in obj if ascii_lower(k) == f]
        if f not in obj and len(like) == 1:
            out[f] = obj[like[0]]
        v = out.get(f)
        if f in INTS and isinstance(v, bool):
            out[f] = int(v)
        elif f not in INTS and isinstance(v, int) and not isinstance(v, bool):
            out[f] = str(v)
    return out


def lake_assessed(lake_rows):
    """(object_key, run_id, landed_at, cleaned row, reason) per object."""
    out = []
    for r in lake_rows:
        obj = strict_object(r["body"])
        row = cleaned_row(obj)
        if obj is None:
            reason = "malformed"
        elif obj.get("index") is None:
            reason = "no_key"
        elif row["id_index"] is None:
            reason = "bad_key"
        else:
            reason = None
        out.append((r["object_key"], r["run_id"], r["landed_at"], row, reason))
    return out


def upsert(served_rows, lake_rows):
    table = {int(r["id_index"]): {c: r[c] for c in VALUES} for r in served_rows}
    best = {}
    for key, _run, landed, row, reason in lake_assessed(lake_rows):
        if reason is None:
            k = row["id_index"]
            if k not in best or (landed, key) > best[k][0]:
                best[k] = ((landed, key), row)
    for k, (_o, row) in best.items():
        table[k] = {c: row[c] for c in VALUES}
    return table, {k: row for k, (_o, row) in best.items()}


def messages_cleaned(msgs):
    """(timestamp, partition, offset, cleaned row) per message."""
    return [
        (m["timestamp"], m["partition"], m["offset"], cleaned_row(strict_object(decode(m["value"]))))
        for m in msgs
    ]


def latest_per_key(cleaned):
    best = {}
    for ts, p, o, row in cleaned:
        k = row["id_index"]
        if k is None:
            continue
        if k not in best or (ts, p, o) > best[k][0]:
            best[k] = ((ts, p, o), row)
    return {k: row for k, (_o, row) in best.items()}


def version_history(cleaned):
    per = defaultdict(list)
    for ts, p, o, row in cleaned:
        if row["id_index"] is not None:
            per[row["id_index"]].append(((ts, p, o), tuple(row[c] for c in VALUES)))
    out = []
    for k, items in per.items():
        items.sort(key=lambda x: x[0])
        versions = []
        for order, vals in items:
            if not versions or versions[-1][1] != vals:
                versions.append([order[0], vals, 1])
            else:
                versions[-1][2] += 1
        for i, (start, vals, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, i + 1, start, end, n, *vals))
    return out


def prior_max_late(msgs):
    per = defaultdict(list)
    for m in msgs:
        per[m["partition"]].append((m["offset"], m["timestamp"]))
    out = []
    for p, items in per.items():
        items.sort()
        best = None
        for off, ts in items:
            if best is not None and ts < best:
                out.append((p, off, ts, (best - ts) / dt.timedelta(seconds=1)))
            best = ts if best is None or ts > best else best
    return out


def count_by(items):
    return Counter(items)
