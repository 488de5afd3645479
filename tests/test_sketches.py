"""Jobs with tolerances: checked against exact answers computed in DuckDB or plain Python."""

import math
from collections import defaultdict

import pytest

from response_mart.plans import quality_jobs as j
from response_mart.plans import report_jobs
from tests.conftest import data_dir
from tests.oracle import duck

TABLES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLES)
def test_approx_percentiles_within_rank_error(spark, tables):
    root = data_dir(tables)
    got = {(r.borough, r.year_number): r for r in j.approx_response_percentiles(spark, root).collect()}
    exact = report_jobs.view(spark, root).where("t_incident IS NOT NULL AND response_seconds IS NOT NULL")
    values = defaultdict(list)
    for r in exact.select("borough", "year_number", "response_seconds").collect():
        values[(r.borough, r.year_number)].append(r.response_seconds)
    assert set(got) == set(values)
    for k, vs in values.items():
        n = len(vs)
        assert got[k].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = getattr(got[k], name)
            assert v in vs
            # With ties, any rank the value occupies may stand for it.
            low = sum(1 for x in vs if x < v) + 1
            high = sum(1 for x in vs if x <= v)
            assert low <= n * (q + 0.01) + 1 and high >= n * (q - 0.01)


@pytest.mark.parametrize("tables", TABLES)
def test_approx_distinct_within_five_percent(spark, tables):
    root = data_dir(tables)
    con = duck(root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(
        "SELECT date_trunc('month', landed_on)::DATE, upper(trim(incident_borough)), count(*), "
        "count(DISTINCT starfire_incident_id) FROM dispatch_incidents GROUP BY ALL").fetchall()}
    got = j.approx_distinct_incidents_per_month(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[(r.landed_month, r.borough)]
        assert r.rows == rows
        assert r.approx_incidents <= rows
        assert abs(r.approx_incidents - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("tables", TABLES)
def test_heavy_hitters_report_exactly_the_heavy_boxes(spark, tables):
    root = data_dir(tables)
    con = duck(root)
    n = con.execute("SELECT count(*) FROM dispatch_incidents").fetchall()[0][0]
    counts = {(r[0], r[1]): r[2] for r in con.sql(
        "SELECT upper(trim(alarm_box_borough)), alarm_box_number, count(*) FROM dispatch_incidents "
        "WHERE alarm_box_borough IS NOT NULL AND alarm_box_number IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r.borough, r.alarm_box_number): r.approx_rows
           for r in j.approx_heavy_hitter_boxes(spark, root).collect()}
    for box, c in counts.items():
        if c >= 0.01 * n:
            assert box in got
        if c < 0.005 * n:
            assert box not in got
    for box, c in got.items():
        assert abs(c - counts[box]) <= 0.005 * n


@pytest.mark.parametrize("tables", TABLES)
def test_stratified_sample_laws(spark, tables):
    root = data_dir(tables)
    latest = report_jobs.latest(spark, root).selectExpr(
        "starfire_incident_id", "upper(trim(incident_borough)) AS borough", "landed_on")
    population = {r.starfire_incident_id: (r.borough, r.landed_on) for r in latest.collect()}
    first = j.stratified_incident_sample(spark, root).collect()
    second = j.stratified_incident_sample(spark, root).collect()
    assert sorted(first) == sorted(second)
    ids = [r.starfire_incident_id for r in first]
    assert len(ids) == len(set(ids))
    for r in first:
        assert population[r.starfire_incident_id] == (r.borough, r.landed_on)
    sizes = defaultdict(int)
    for b, _ in population.values():
        sizes[b] += 1
    kept = defaultdict(int)
    for r in first:
        kept[r.borough] += 1
    for b, size in sizes.items():
        assert abs(kept[b] - 0.01 * size) <= 4 * math.sqrt(0.01 * size) + 2


def _components_by_union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_box = defaultdict(list)
    for z, b, n in rows:
        parent.setdefault(z, z)
        if b is not None and n is not None:
            by_box[(b, n)].append(z)
    for zs in by_box.values():
        for z in zs[1:]:
            ra, rb = find(zs[0]), find(z)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for z in parent:
        groups[find(z)].append(z)
    return {z: (min(g), len(g)) for g in groups.values() for z in g}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_zip_components_match_union_find(spark, tables):
    root = data_dir(tables)
    con = duck(root)
    rows = con.sql("SELECT trim(zipcode), upper(trim(alarm_box_borough)), alarm_box_number "
                   "FROM dispatch_incidents WHERE zipcode IS NOT NULL AND trim(zipcode) <> ''").fetchall()
    expected = _components_by_union_find(rows)
    got = {r.zip: (r.component, r.component_size)
           for r in j.zip_connected_components(spark, root).collect()}
    assert got == expected
