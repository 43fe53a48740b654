"""Every JSON-dependent query compared with the brute-force Python version
(tests/brute.py) on the small tables and on the copy with odd rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import brute
from helpers import DATASETS, data_root, spark_rows, table_rows
from tidepool.plans import lake, monitoring, served, topic

_CACHE: dict = {}


def tables(name: str):
    """(folder, loader) of one dataset."""
    root = data_root() / name

    def load(t):
        key = (name, t)
        if key not in _CACHE:
            _CACHE[key] = table_rows(root, t)
        return _CACHE[key]

    return str(root), load


def parsed_text(v):
    """Text values compare as parsed JSON when they are JSON text."""
    if v is None:
        return None
    try:
        return ("json", json.dumps(json.loads(v), sort_keys=True))
    except Exception:
        return ("text", v)


def norm_row(row: dict, cols) -> tuple:
    return tuple(parsed_text(row[c]) if isinstance(row[c], str) else row[c] for c in cols)


@pytest.fixture(params=DATASETS)
def ds(request):
    return tables(request.param)


def test_clean_records(spark, ds):
    root, load = ds
    msgs = load("pin_messages")
    expected = Counter(
        (m["partition"], m["offset"], *norm_row(brute.cleaned_row(brute.strict_object(brute.decode(m["value"]))), brute.SERVED))
        for m in msgs
    )
    df = topic.clean_records(spark, root)
    assert df.columns == ["partition", "offset", *brute.SERVED]
    got = Counter((r[0], r[1], *[parsed_text(v) if isinstance(v, str) else v for v in r[2:]]) for r in spark_rows(df))
    assert got == expected


def test_clean_is_idempotent_on_served_rows(spark, ds):
    root, _ = ds
    from pyspark.sql import functions as F

    from tidepool.operators.clean import clean_text
    from tidepool.plans.served import republish

    once = lake.served_after_load(spark, root)
    again = clean_text(republish(once), F.col("value")).select(*brute.SERVED)
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(once), key=repr)


def test_lake_malformed_and_rejects(spark, ds):
    root, load = ds
    rows = load("lake_objects")
    exp_malformed = {r["object_key"]: brute.body_problem(r["body"]) for r in rows if brute.body_problem(r["body"])}
    got = {r[0]: r[2] for r in spark_rows(lake.malformed_quarantine(spark, root))}
    assert got == exp_malformed
    exp_rejects = {k: reason for k, _run, _at, _row, reason in brute.lake_assessed(rows) if reason}
    got = {r[0]: r[2] for r in spark_rows(lake.conform_rejects(spark, root))}
    assert got == exp_rejects


def _served_table(root, load):
    table, _ = brute.upsert(load("served_pins"), load("lake_objects"))
    return table


def test_daily_load_table(spark, ds):
    root, load = ds
    table = _served_table(root, load)
    expected = {(k, *norm_row(v, brute.VALUES)) for k, v in table.items()}
    got = [(r[0], *[parsed_text(x) if isinstance(x, str) else x for x in r[1:]]) for r in spark_rows(lake.served_after_load(spark, root))]
    assert len(got) == len(set(r[0] for r in got))
    assert set(got) == expected


def test_full_rebuild(spark, ds):
    root, load = ds
    _, winners = brute.upsert([], load("lake_objects"))
    expected = {(k, *norm_row(v, brute.VALUES)) for k, v in winners.items()}
    got = {(r[0], *[parsed_text(x) if isinstance(x, str) else x for x in r[1:]]) for r in spark_rows(lake.full_rebuild(spark, root))}
    assert got == expected


def test_upsert_change_log(spark, ds):
    root, load = ds
    served_rows = {int(r["id_index"]): r for r in load("served_pins")}
    _, winners = brute.upsert([], load("lake_objects"))
    expected = {}
    for k, row in winners.items():
        if k not in served_rows:
            expected[k] = ("insert", [])
        else:
            diff = [c for c in brute.VALUES if served_rows[k][c] != row[c]]
            expected[k] = ("update", diff) if diff else ("unchanged", [])
    got = {r[0]: (r[1], list(r[2])) for r in spark_rows(lake.change_log(spark, root))}
    assert got == expected


def test_served_category_counts_and_mix(spark, ds):
    root, load = ds
    table = _served_table(root, load)
    exp = Counter(v["category"] for v in table.values())
    got = dict(spark_rows(served.served_category_counts(spark, root)))
    assert got == dict(exp)
    cells = Counter((v["category"], v["is_image_or_video"]) for v in table.values())
    dl = Counter((v["category"], v["is_image_or_video"]) for v in table.values() if v["downloaded"] == 1)
    mix = {(r[0], r[1], r[2]): (r[3], r[4]) for r in spark_rows(served.served_media_mix(spark, root))}
    for (c, m), n in cells.items():
        assert mix[("cell", c, m)] == (n, dl[(c, m)])
    for c, n in exp.items():
        assert mix[("category", c, None)][0] == n
    assert mix[("total", None, None)] == (len(table), sum(dl.values()))
    assert len(mix) == len(cells) + len(exp) + 1


def test_preview(spark, ds):
    root, load = ds
    rows = []
    for r in load("lake_objects"):
        obj = brute.strict_object(r["body"])
        if obj is not None:
            rows.append((r["object_key"], brute.cleaned_row(obj)))
    rows.sort(key=lambda x: (x[1]["id_index"] is None, x[1]["id_index"] or 0, x[0]))
    expected = [(k, *norm_row(row, brute.SERVED)) for k, row in rows[:20]]
    got = [(r[0], *[parsed_text(x) if isinstance(x, str) else x for x in r[1:]]) for r in spark_rows(lake.preview(spark, root))]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_served_as_of(spark, ds):
    root, load = ds
    cutoff = dt.datetime(2026, 11, 15)
    cleaned = [c for c in brute.messages_cleaned(load("pin_messages")) if c[0] <= cutoff]
    latest = brute.latest_per_key(cleaned)
    expected = {(k, *norm_row(v, brute.VALUES)) for k, v in latest.items()}
    got = {(r[0], *[parsed_text(x) if isinstance(x, str) else x for x in r[1:]]) for r in spark_rows(topic.served_as_of(spark, root))}
    assert got == expected


def test_new_pins_per_day(spark, ds):
    root, load = ds
    first = {}
    for ts, p, o, row in brute.messages_cleaned(load("pin_messages")):
        k = row["id_index"]
        if k is not None and (k not in first or (ts, p, o) < first[k][0]):
            first[k] = ((ts, p, o), row["category"])
    expected = Counter((o[0].date(), cat) for o, cat in first.values())
    got = {(r[0], r[1]): r[2] for r in spark_rows(topic.new_pins_per_day(spark, root))}
    assert got == dict(expected)


def test_staleness(spark, ds):
    root, load = ds
    latest = brute.latest_per_key(brute.messages_cleaned(load("pin_messages")))
    expected = {}
    for r in load("served_pins"):
        k = int(r["id_index"])
        if k in latest:
            diff = [c for c in brute.VALUES if r[c] != latest[k][c]]
            if diff:
                expected[k] = diff
    got = {r[0]: list(r[1]) for r in spark_rows(topic.staleness(spark, root))}
    assert got == expected


def test_duplicate_keys_and_unique_ids(spark, ds):
    root, load = ds
    cleaned = brute.messages_cleaned(load("pin_messages"))
    per = defaultdict(list)
    for ts, _p, _o, row in cleaned:
        if row["id_index"] is not None:
            per[row["id_index"]].append((ts, tuple(row[c] for c in brute.VALUES)))
    expected = {
        k: (len(v), len({x[1] for x in v}), min(x[0] for x in v), max(x[0] for x in v)) for k, v in per.items() if len(v) >= 2
    }
    got = {r[0]: tuple(r[1:]) for r in spark_rows(topic.duplicate_key_versions(spark, root))}
    assert got == expected
    uid = defaultdict(list)
    for _ts, _p, _o, row in cleaned:
        if row["id_index"] is not None and row["unique_id"] is not None:
            uid[row["unique_id"]].append(row["id_index"])
    expected = {u: (len(set(k)), min(k), max(k), len(k)) for u, k in uid.items() if len(set(k)) >= 2}
    got = {r[0]: tuple(r[1:]) for r in spark_rows(topic.unique_id_conflicts(spark, root))}
    assert got == expected


def test_marker_reports(spark, ds):
    root, load = ds
    parsed = [brute.parsed_row(brute.strict_object(brute.decode(m["value"]))) for m in load("pin_messages")]
    strings = [c for c in brute.SERVED if c not in ("id_index", "downloaded")]
    profile = {r[0]: tuple(r[1:]) for r in spark_rows(topic.null_profile(spark, root))}
    for c in brute.SERVED:
        vals = [p[c] for p in parsed]
        marker = sum(1 for v in vals if v in brute.MARKERS) if c in strings else 0
        nulls = sum(1 for v in vals if v is None) + marker
        empty = sum(1 for v in vals if v == "") if c in strings else 0
        assert profile[c] == (nulls, empty, marker), c
    home = dict(zip(brute.MARKERS, ["image_src", "tag_list", "follower_count", "description", "title"]))
    expected = Counter((p[c], c) for p in parsed for c in strings if p[c] in brute.MARKERS)
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(topic.marker_placement(spark, root))}
    assert got == {k: (n, home[k[0]] == k[1]) for k, n in expected.items()}
    lowered = [m.lower() for m in brute.MARKERS]

    def near(v):
        if v is None or v in brute.MARKERS:
            return False
        f = v.strip().lower()
        return any(f == m or (m.startswith(f) and len(f) >= 10) for m in lowered)

    expected = Counter((c, p[c]) for p in parsed for c in strings if near(p[c]))
    got = {(r[0], r[1]): r[2] for r in spark_rows(topic.near_miss_markers(spark, root))}
    assert got == dict(expected)


def test_hot_keys(spark, ds):
    root, load = ds
    cleaned = brute.messages_cleaned(load("pin_messages"))
    total = len(cleaned)
    counts = Counter(row["id_index"] for *_x, row in cleaned if row["id_index"] is not None)
    expected = {k: n for k, n in counts.items() if n > 0.01 * total}
    got = {r[0]: (r[1], r[2]) for r in spark_rows(topic.hot_keys(spark, root))}
    assert {k: v[0] for k, v in got.items()} == expected
    for k, (n, share) in got.items():
        assert share == pytest.approx(n / total)
    approx = {r[0]: r[1] for r in spark_rows(topic.approx_hot_keys(spark, root))}
    for k, n in counts.items():
        if n > 0.01 * total:
            assert k in approx
        if n < 0.009 * total:
            assert k not in approx
    for k, est in approx.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_approx_distinct_per_category(spark, ds):
    root, load = ds
    per = defaultdict(set)
    for *_x, row in brute.messages_cleaned(load("pin_messages")):
        per[row["category"]].add(row["id_index"])
    got = dict(spark_rows(topic.approx_distinct_per_category(spark, root)))
    assert set(got) == set(per)
    for c, keys in per.items():
        exact = len(keys - {None})
        assert (got[c] == 0) if exact == 0 else abs(got[c] - exact) <= 0.02 * exact


def test_version_history(spark, ds):
    root, load = ds
    expected = {
        tuple(parsed_text(x) if isinstance(x, str) else x for x in r)
        for r in brute.version_history(brute.messages_cleaned(load("pin_messages")))
    }
    got = {tuple(parsed_text(x) if isinstance(x, str) else x for x in r) for r in spark_rows(topic.version_history(spark, root))}
    assert got == expected


def test_late_messages(spark, ds):
    root, load = ds
    expected = {(p, o): (ts, round(s, 6)) for p, o, ts, s in brute.prior_max_late(load("pin_messages"))}
    got = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in spark_rows(topic.late_messages(spark, root))}
    assert got == expected


def test_topic_lake_reconcile(spark, ds):
    root, load = ds
    t = Counter(row["id_index"] for *_x, row in brute.messages_cleaned(load("pin_messages")) if row["id_index"] is not None)
    lk = Counter(row["id_index"] for _k, _r, _a, row, _why in brute.lake_assessed(load("lake_objects")) if row["id_index"] is not None)
    expected = {k: (True, False, n) for k, n in t.items() if k not in lk}
    expected.update({k: (False, True, n) for k, n in lk.items() if k not in t})
    got = {r[0]: tuple(r[1:]) for r in spark_rows(lake.topic_lake_reconcile(spark, root))}
    assert got == expected


def test_schema_drift(spark, ds):
    root, load = ds
    counts = defaultdict(Counter)
    for r in load("lake_objects"):
        obj = brute.strict_object(r["body"])
        if obj is None:
            continue
        raw = json.loads(r["body"], parse_float=lambda s: ("float", s), parse_int=lambda s: ("int", s))
        for k, v in raw.items():
            if isinstance(v, tuple):
                kind = "integers" if v[0] == "int" else "other_numbers"
            elif isinstance(v, bool):
                kind = "booleans"
            elif v is None:
                kind = "nulls"
            elif isinstance(v, str):
                kind = "strings"
            elif isinstance(v, dict):
                kind = "objects_nested"
            else:
                kind = "arrays"
            counts[k][kind] += 1
    kinds = ["strings", "integers", "other_numbers", "booleans", "nulls", "objects_nested", "arrays"]
    expected = {k: (sum(c.values()), *[c[x] for x in kinds], k in brute.FIELDS) for k, c in counts.items()}
    got = {r[0]: tuple(r[1:]) for r in spark_rows(lake.schema_drift(spark, root))}
    assert got == expected


def test_run_inventory_and_duplicates(spark, ds):
    root, load = ds
    rows = load("lake_objects")
    per = defaultdict(list)
    for r in rows:
        per[r["run_id"]].append(r)
    expected = {
        run: (
            len(rs),
            sum(len(r["body"].encode()) for r in rs),
            len({r["body"] for r in rs}),
            sum(1 for r in rs if brute.body_problem(r["body"])),
            min(r["landed_at"] for r in rs),
            max(r["landed_at"] for r in rs),
        )
        for run, rs in per.items()
    }
    got = {r[0]: tuple(r[1:]) for r in spark_rows(lake.run_inventory(spark, root))}
    assert got == expected
    by_body = defaultdict(list)
    for r in rows:
        by_body[r["body"]].append(r)
    expected = {
        b: (len(rs), len({r["run_id"] for r in rs}), min((r["landed_at"], r["object_key"]) for r in rs)[1])
        for b, rs in by_body.items()
        if len(rs) >= 2
    }
    got = {r[0]: tuple(r[1:]) for r in spark_rows(lake.duplicate_bodies(spark, root))}
    assert got == expected


def test_size_quantiles_rank_error(spark, ds):
    root, load = ds
    per = defaultdict(list)
    for m in load("pin_messages"):
        if m["value"] is not None:
            per[m["partition"]].append(len(m["value"]))
    import math

    got = {r[0]: r[1:] for r in spark_rows(topic.size_quantiles(spark, root))}
    assert set(got) == set(per)
    for p, sizes in per.items():
        sizes.sort()
        n = len(sizes)

        def at(q):
            return sizes[min(max(math.ceil(q * n), 1), n) - 1]

        for q, v in zip((0.5, 0.9, 0.99), got[p]):
            assert at(q - 0.01) <= v <= at(q + 0.01)


def test_exposition_lines(spark, ds):
    root, _ = ds
    lines = spark_rows(monitoring.exposition(spark, root))
    assert lines
    for d, s, r, metric, line in lines:
        name, rest = line.split("{", 1)
        labels, value = rest.rsplit("} ", 1)
        assert name == metric
        assert labels == f'datname="{d}",relname="{r}",schemaname="{s}"'
        v = float(value)
        assert repr(v) == value or (v == int(v) and str(int(v)) == value)


def test_incremental_after_date(spark, ds):
    root, load = ds
    newer = [r for r in load("lake_objects") if r["run_id"][4:14] > "2026-11-20"]
    table, _ = brute.upsert(load("served_pins"), newer)
    expected = {(k, *norm_row(v, brute.VALUES)) for k, v in table.items()}
    got = {(r[0], *[parsed_text(x) if isinstance(x, str) else x for x in r[1:]]) for r in spark_rows(lake.incremental_after(spark, root))}
    assert got == expected


def test_served_null_profile(spark, ds):
    root, load = ds
    table = _served_table(root, load)
    got = {r[0]: tuple(r[1:]) for r in spark_rows(served.served_null_profile(spark, root))}
    strings = [c for c in brute.VALUES if c != "downloaded"]
    rows = [dict(v, id_index=k) for k, v in table.items()]
    for c in brute.SERVED:
        vals = [r[c] for r in rows]
        markers = sum(1 for v in vals if v in brute.MARKERS) if c in strings else 0
        nulls = sum(1 for v in vals if v is None) + markers
        empty = sum(1 for v in vals if v == "") if c in strings else 0
        assert got[c] == (nulls, empty, markers), c
        assert markers == 0


def test_hourly_throughput(spark, ds):
    root, load = ds
    per = defaultdict(lambda: [0, 0, 0, 0])
    for m in load("pin_messages"):
        ts = m["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0)
        v = m["value"]
        per[hour][0] += 1
        per[hour][1] += len(v) if v is not None else 0
        per[hour][2] += v is None
        per[hour][3] += v is not None and brute.strict_object(brute.decode(v)) is None
    got = {r[0]: tuple(r[1:]) for r in spark_rows(topic.hourly_throughput(spark, root))}
    assert got == {h: tuple(x) for h, x in per.items()}


def _lag(r):
    if not r["in_recovery"]:
        return 0.0
    if r["last_replay"] is None:
        return 0.0
    return max(0.0, (r["as_of"] - r["last_replay"]) / dt.timedelta(seconds=1))


def test_replica_lag_quantiles_rank_error(spark, ds):
    import math

    root, load = ds
    rows = {tuple(sorted(r.items())): r for r in load("replica_status")}.values()
    per = defaultdict(list)
    for r in rows:
        if r["in_recovery"]:
            per[(r["instance"], r["as_of"].date())].append(_lag(r))
    got = {(r[0], r[1]): r[2:] for r in spark_rows(monitoring.replica_lag_quantiles(spark, root))}
    assert set(got) == set(per)
    for key, lags in per.items():
        lags.sort()
        n = len(lags)

        def at(q):
            return lags[min(max(math.ceil(q * n), 1), n) - 1]

        for q, v in zip((0.5, 0.95, 0.99), got[key]):
            assert at(q - 0.01) - 1e-6 <= v <= at(q + 0.01) + 1e-6


def test_exposition_matches_latest_samples(spark, ds):
    root, load = ds
    rows = {tuple(sorted(r.items())): r for r in load("table_stats")}.values()
    latest = {}
    for r in rows:
        k = (r["datname"], r["schemaname"], r["relname"])
        if k not in latest or r["snapshot_at"] > latest[k]["snapshot_at"]:
            latest[k] = r
    times = ["last_vacuum", "last_autovacuum", "last_analyze", "last_autoanalyze"]
    cols = [
        "seq_scan", "seq_tup_read", "idx_scan", "idx_tup_fetch", "n_tup_ins", "n_tup_upd", "n_tup_del",
        "n_tup_hot_upd", "n_live_tup", "n_dead_tup", "n_mod_since_analyze", *times,
        "vacuum_count", "autovacuum_count", "analyze_count", "autoanalyze_count",
    ]

    def esc(s):
        return s.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")

    def fmt(v):
        return str(int(v)) if v == int(v) and abs(v) < 1e15 else repr(v)

    expected = {}
    for (d, s, rel), r in latest.items():
        for c in cols:
            v = r[c]
            if c in times:
                v = 0.0 if v is None else (v - dt.datetime(1970, 1, 1)) / dt.timedelta(seconds=1)
            if v is None:
                continue
            metric = "pg_stat_user_tables_" + c
            expected[(d, s, rel, metric)] = f'{metric}{{datname="{esc(d)}",relname="{esc(rel)}",schemaname="{esc(s)}"}} {fmt(float(v))}'
    got = {tuple(r[:4]): r[4] for r in spark_rows(monitoring.exposition(spark, root))}
    assert got == expected
