"""Property tests of the custom operators against brute-force answers on generated inputs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from response_mart.operators.changes import apply_change_feed, initial_state, live_rows, merge_changes
from response_mart.operators.episodes import episodes
from response_mart.operators.intervals import peak_open_per_day
from response_mart.schemas import SOURCE_COLUMNS

BASE = dt.datetime(2021, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Event offsets in minutes over a few days, so runs cross midnight.
events_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4 * 24 * 60)),
                     min_size=1, max_size=40)


def brute_episodes(events, gap):
    out = set()
    by_key = defaultdict(list)
    for k, t in events:
        by_key[k].append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.add((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.add((k, start, last, n))
    return out


@SETTINGS
@given(events_st)
def test_episodes_match_brute_force(spark, events):
    rows = [(k, BASE + dt.timedelta(minutes=m)) for k, m in events]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = {(r.k, r.episode_start, r.episode_end, r.incidents)
           for r in episodes(df, ["k"], "t", 3600).collect()}
    assert got == brute_episodes(rows, 3600)


intervals_st = st.lists(st.tuples(st.integers(0, 3 * 24 * 60), st.integers(1, 36 * 60)),
                        min_size=1, max_size=25)


def brute_peaks(intervals):
    peaks = {}
    points = sorted({s for s, _ in intervals} | {e for _, e in intervals})
    days = set()
    for s, e in intervals:
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            days.add(d)
            d += dt.timedelta(days=1)
    for d in days:
        lo = dt.datetime.combine(d, dt.time())
        hi = lo + dt.timedelta(days=1)
        probes = [lo] + [p for p in points if lo <= p < hi]
        peaks[d] = max(sum(1 for s, e in intervals if s <= p < e) for p in probes)
    return peaks


@SETTINGS
@given(intervals_st)
def test_peak_open_matches_brute_force(spark, spans):
    intervals = [(BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=s + length))
                 for s, length in spans]
    df = spark.createDataFrame([("X", s, e) for s, e in intervals], "k string, s timestamp, e timestamp")
    got = {r.day: r.peak_open for r in peak_open_per_day(df, "k", "s", "e").collect()}
    assert got == brute_peaks(intervals)


changes_st = st.lists(st.tuples(st.integers(1, 60), st.sampled_from(["1", "2", "3", "4"]),
                                st.sampled_from(["insert", "update", "delete"])),
                      min_size=1, max_size=20, unique_by=lambda c: c[0])


def _changes(spark, rows):
    ddl = ", ".join(["change_id bigint", "change_type string"]
                    + [f"{c} {'int' if c == 'alarm_box_number' else 'string'}"
                       for c in SOURCE_COLUMNS])
    data = []
    for cid, iid, kind in rows:
        rec = dict.fromkeys(SOURCE_COLUMNS)
        rec.update({"starfire_incident_id": iid, "incident_borough": f"B{cid}",
                    "alarm_box_number": cid})
        data.append((cid, kind) + tuple(rec[c] for c in SOURCE_COLUMNS))
    return spark.createDataFrame(data, ddl)


@SETTINGS
@given(changes_st, st.integers(0, 2**31))
def test_change_merge_ignores_batching_and_repeats(spark, rows, seed):
    base = _changes(spark, [(0, "1", "insert"), (0, "9", "insert")]).drop(
        "change_id", "change_type")
    all_at_once = {tuple(r) for r in apply_change_feed(base, _changes(spark, rows)).collect()}
    # Same changes, in reversed order, split in two batches, the first batch delivered twice.
    rev = list(reversed(rows))
    first, second = rev[: len(rev) // 2], rev[len(rev) // 2:]
    state = initial_state(base)
    for part in (first, first, second):
        if part:
            state = merge_changes(state, _changes(spark, part))
    assert {tuple(r) for r in live_rows(state).collect()} == all_at_once
    # Brute force: the greatest change id per incident decides.
    best = {}
    for cid, iid, kind in rows:
        if iid not in best or cid > best[iid][0]:
            best[iid] = (cid, kind)
    expect_ids = {"1", "9"} - set(best) | {i for i, (_, k) in best.items() if k != "delete"}
    assert {r[0] for r in all_at_once} == expect_ids


values_st = st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(-120, 400)),
                     min_size=1, max_size=60)


@SETTINGS
@given(values_st)
def test_nearest_rank_percentiles_match_definition(spark, rows):
    import math

    from response_mart.operators.incidents import nearest_rank_percentiles
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.p50, r.p90, r.n, round(r["mean"], 6)) for r in
           nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    expected = {}
    for g, vs in groups.items():
        vs.sort()
        # Smallest value with at least ceil(q * n) values at or below it.
        expected[g] = (*(vs[math.ceil(q * len(vs) / 100) - 1] for q in (50, 90)), len(vs), round(sum(vs) / len(vs), 6))
    assert got == expected
