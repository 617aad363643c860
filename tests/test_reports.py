import collections
import datetime as dt
import math
from decimal import Decimal

import brute
import pytest
from tables import approx_bag, rows, topic_rows

from citysense.plans import reports as R
from citysense.plans.observations import enriched_rows


@pytest.fixture(scope="module")
def parsed(odd):
    out = []
    for r in topic_rows(odd):
        ts, node, path, val = brute.parse_payload(r["value"])
        out.append(dict(partition=r["partition"], offset=r["offset"], ts=ts, node_id=node,
                        sensor_path=path, value=None if val is None else float(val),
                        timestamp=r["timestamp"], raw=r["value"]))
    return out


@pytest.fixture(scope="module")
def facts(spark, odd):
    return [r.asDict() for r in enriched_rows(spark, odd).collect()]


def day_of(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()


def test_filter_valid_range(spark, odd, parsed):
    bounds = {r["sensor_path"]: (r["hrf_min"], r["hrf_max"]) for r in rows(odd, "sensor_registry")}
    exp = []
    for p in parsed:
        if p["ts"] is None or p["value"] is None:
            continue
        lo, hi = bounds.get(p["sensor_path"], (None, None))
        v = Decimal(p["value"])
        if (lo is None or v >= lo) and (hi is None or v <= hi):
            exp.append((p["partition"], p["offset"]))
    got = [(r.partition, r.offset) for r in R.filter_valid_range(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_out_of_range_report(spark, odd, parsed):
    reg = [r for r in rows(odd, "sensor_registry")
           if r["hrf_min"] is not None or r["hrf_max"] is not None]
    exp = []
    for r in reg:
        vals = [Decimal(p["value"]) for p in parsed if p["sensor_path"] == r["sensor_path"]
                and p["ts"] is not None and p["value"] is not None]
        exp.append((r["sensor_path"], len(vals),
                    sum(1 for v in vals if r["hrf_min"] is not None and v < r["hrf_min"]),
                    sum(1 for v in vals if r["hrf_max"] is not None and v > r["hrf_max"])))
    got = [tuple(r) for r in R.out_of_range_report(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_node_activity_and_top_nodes(spark, odd, parsed):
    g = collections.defaultdict(list)
    for p in parsed:
        if p["ts"] is not None:
            g[p["node_id"]].append(p)
    exp = [(k, len(v), min(x["ts"] for x in v), max(x["ts"] for x in v),
            len({x["sensor_path"] for x in v if x["sensor_path"] is not None}))
           for k, v in g.items()]
    got = [tuple(r) for r in R.node_activity_summary(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)
    ranked = sorted(((k, len(v)) for k, v in g.items() if k is not None),
                    key=lambda kv: (-kv[1], kv[0]))[:10]
    top = [(r.rank, r.node_id, r.n_messages) for r in R.top_reporting_nodes(spark, odd).collect()]
    assert sorted(top) == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]


def test_daily_node_sensor_stats(spark, odd, parsed):
    g = collections.defaultdict(list)
    for p in parsed:
        if p["ts"] is not None and brute.air_quality(p["sensor_path"]):
            g[(p["node_id"], p["sensor_path"], day_of(p["ts"]))].append(
                brute.round_reading(p["value"]))
    exp = []
    for k, vs in g.items():
        v = [x for x in vs if x is not None]
        exp.append(k + (len(vs), len(v), min(v) if v else None, max(v) if v else None,
                        sum(v) / len(v) if v else None))
    got = [tuple(r) for r in R.daily_node_sensor_stats(spark, odd).collect()]
    assert approx_bag(got) == approx_bag(exp)


def test_late_message_report(spark, odd, parsed):
    g = collections.defaultdict(list)
    for p in parsed:
        if p["ts"] is not None:
            g[day_of(p["ts"])].append(p["timestamp"].timestamp() - p["ts"])
    exp = [(d, len(v), sum(1 for x in v if x > 600), sum(1 for x in v if x < 0), max(v))
           for d, v in g.items()]
    got = [tuple(r) for r in R.late_message_report(spark, odd).collect()]
    assert approx_bag(got, 3) == approx_bag(exp, 3)


def test_inventory_collisions_duplicates(spark, odd, parsed):
    reg = {r["sensor_path"] for r in rows(odd, "sensor_registry")}
    g = collections.defaultdict(list)
    for p in parsed:
        if p["sensor_path"] is not None:
            g[p["sensor_path"]].append(p["ts"])
    exp = []
    for k, ts in g.items():
        t = [x for x in ts if x is not None]
        exp.append((k, len(ts), min(t) if t else None, max(t) if t else None, k in reg,
                    brute.air_quality(k)))
    got = [tuple(r) for r in R.sensor_path_inventory(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)

    nodes = rows(odd, "node_registry")
    by_vsn = collections.defaultdict(list)
    for n in nodes:
        if n["vsn"] is not None:
            by_vsn[n["vsn"]].append(n["node_id"])
    exp = [(v, len(ids), tuple(sorted(ids)), sum(1 for p in parsed if p["node_id"] == v))
           for v, ids in by_vsn.items() if len(ids) >= 2]
    got = [(r.vsn, r.n_nodes, tuple(r.node_ids), r.n_messages)
           for r in R.vsn_collision_report(spark, odd).collect()]
    assert sorted(got) == sorted(exp)

    copies = collections.defaultdict(list)
    for p in parsed:
        if p["raw"] is not None:
            copies[p["raw"]].append(p["timestamp"])
    exp = {k.decode("utf-8", "replace"): (len(v), min(v), max(v))
           for k, v in copies.items() if len(v) >= 2}
    got = {r.payload: (r.copies, r.first_seen, r.last_seen)
           for r in R.duplicate_payload_report(spark, odd).collect()}
    assert set(got) == set(exp)
    assert all(got[k][0] == exp[k][0] for k in exp)


def test_approx_active_nodes_within_bound(spark, odd, parsed):
    g = collections.defaultdict(list)
    for p in parsed:
        if p["ts"] is not None:
            g[day_of(p["ts"])].append(p["node_id"])
    got = {r.day: (r.n_messages, r.approx_nodes)
           for r in R.approx_active_nodes_daily(spark, odd).collect()}
    assert set(got) == set(g)
    for d, ids in g.items():
        exact = len({i for i in ids if i is not None})
        assert got[d][0] == len(ids)
        assert abs(got[d][1] - exact) <= 0.05 * exact


def test_fact_aggregates(spark, odd, facts):
    def stats(vs):
        v = [x for x in vs if x is not None]
        return (len(vs), len(v), sum(v) / len(v) if v else None, min(v) if v else None,
                max(v) if v else None)
    area = collections.defaultdict(list)
    cell = collections.defaultdict(list)
    for f in facts:
        h = f["ts"] // 3600 * 3600
        if f["community_area"] is not None:
            area[(f["community_area"], f["sensor_path"], h)].append(f["value_hrf"])
        if f["lat"] is not None and f["lon"] is not None:
            cell[(f["lat"], f["lon"], f["sensor_path"], h)].append(f["value_hrf"])
    got = [tuple(r) for r in R.area_hourly_air_quality(spark, odd).collect()]
    assert approx_bag(got) == approx_bag([k + stats(v) for k, v in area.items()])
    got = [tuple(r) for r in R.cell_hourly_air_quality(spark, odd).collect()]
    assert approx_bag(got) == approx_bag([k + stats(v) for k, v in cell.items()])


def test_latest_reading_per_sensor(spark, odd, facts):
    g = collections.defaultdict(list)
    for f in facts:
        if f["vsn"] is not None:
            g[(f["vsn"], f["sensor_path"])].append(f)
    exp = []
    for k, fs in g.items():
        t = max(f["ts"] for f in fs)
        at = [f for f in fs if f["ts"] == t]
        vals = [f["value_hrf"] for f in at if f["value_hrf"] is not None]
        exp.append(k + (t, max(vals) if vals else None, at[0]["hrf_unit"], len(at)))
    got = [tuple(r) for r in R.latest_reading_per_sensor(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_dimension_coverage(spark, odd, facts):
    reg = {r["sensor_path"] for r in rows(odd, "sensor_registry")}
    g = collections.defaultdict(lambda: [0, 0, 0, 0])
    for f in facts:
        c = g[day_of(f["ts"])]
        c[0] += 1
        c[1] += f["vsn"] is None
        c[2] += f["sensor_path"] not in reg
        c[3] += f["value_hrf"] is None
    got = {r.day: [r.n_rows, r.n_unknown_node, r.n_unknown_sensor, r.n_null_value]
           for r in R.dimension_coverage_report(spark, odd).collect()}
    assert got == dict(g)


def _paired(odd, parsed, path, need_area=False, need_loc=False):
    out = []
    for n in rows(odd, "node_registry"):
        if n["vsn"] is None or (need_area and n["community_area"] is None):
            continue
        if need_loc and (n["lat"] is None or n["lon"] is None):
            continue
        for p in parsed:
            if p["sensor_path"] == path and p["ts"] is not None and p["node_id"] == n["vsn"]:
                v = brute.round_reading(p["value"])
                if v is not None:
                    out.append((p["ts"], v, n))
    return out


def test_heat_island_anomaly(spark, odd, parsed):
    pairs = _paired(odd, parsed, R.TEMPERATURE_PATH, need_area=True)
    area, city = collections.defaultdict(list), collections.defaultdict(list)
    for ts, v, n in pairs:
        h = ts // 3600 * 3600
        area[(n["community_area"], h)].append(v)
        city[h].append(v)
    exp = []
    for (a, h), vs in area.items():
        am, cm = sum(vs) / len(vs), sum(city[h]) / len(city[h])
        exp.append((a, h, am, cm, am - cm, len(vs)))
    got = [tuple(r) for r in R.heat_island_anomaly(spark, odd).collect()]
    assert approx_bag(got, 6) == approx_bag(exp, 6)


def test_noise_hotspots(spark, odd, parsed):
    pairs = _paired(odd, parsed, R.NOISE_PATH, need_loc=True)
    cells = collections.defaultdict(list)
    for ts, v, n in pairs:
        cells[(ts // 3600 * 3600, brute.round_coord(n["lat"]), brute.round_coord(n["lon"]))].append(v)
    by_hour = collections.defaultdict(list)
    for (h, la, lo), vs in cells.items():
        by_hour[h].append((sum(vs) / len(vs), la, lo, len(vs)))
    exp = []
    for h, cs in by_hour.items():
        cs.sort(key=lambda c: (-c[0], c[1], c[2]))
        exp += [(h, i + 1, la, lo, m, n) for i, (m, la, lo, n) in enumerate(cs[:5])]
    got = [tuple(r) for r in R.noise_hotspots(spark, odd).collect()]
    assert approx_bag(got, 6) == approx_bag(exp, 6)


def test_pm_quantiles_within_rank_error(spark, odd, facts):
    g = collections.defaultdict(list)
    for f in facts:
        if (f["sensor_path"] == "alphasense.opc_n2.pm2_5" and f["community_area"] is not None
                and f["value_hrf"] is not None):
            g[(f["community_area"], day_of(f["ts"]))].append(f["value_hrf"])
    got = {(r.community_area, r.day): r for r in R.approx_pm_quantiles_by_area(spark, odd).collect()}
    assert set(got) == set(g)
    for k, vs in g.items():
        vs.sort()
        n = len(vs)
        r = got[k]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(x - want) for x in ranks) <= tol


def test_forecast_uses_only_past_hours(spark, odd, facts):
    out = R.pm25_forecast_next_hour(spark, odd).collect()
    assert out
    for r in out:
        assert r.hours_used in (1, 2, 3)
        assert r.forecast_pm25 is not None
        if r.actual_next is not None:
            assert r.abs_error == pytest.approx(abs(r.forecast_pm25 - r.actual_next))


@pytest.mark.parametrize("conc,aqi,cat", [(0.0, 0, "Good"), (9.0, 50, "Good"),
                                          (9.1, 51, "Moderate"), (12.0, 56, "Moderate"),
                                          (35.4, 100, "Moderate"), (35.5, 101, "Unhealthy for Sensitive Groups"),
                                          (55.5, 151, "Unhealthy"), (150.0, 225, "Very Unhealthy"),
                                          (325.4, 500, "Hazardous"), (400.0, 500, "Hazardous"),
                                          (-1.0, None, None)])
def test_pm25_index_bands(spark, conc, aqi, cat):
    from pyspark.sql import functions as F
    from citysense.operators.air_index import pm25_index
    df = spark.createDataFrame([(conc,)], "c double")
    i, c = pm25_index(F.col("c"))
    assert tuple(df.select(i, c).first()) == (aqi, cat)


def test_cell_index_uses_truncated_hourly_means(spark, odd, facts):
    from decimal import ROUND_FLOOR
    from citysense.operators.air_index import PM25_BANDS
    g = collections.defaultdict(list)
    for f in facts:
        if (f["sensor_path"] == "alphasense.opc_n2.pm2_5" and f["lat"] is not None
                and f["lon"] is not None and f["value_hrf"] is not None):
            g[(f["lat"], f["lon"], f["ts"] // 3600 * 3600)].append(f["value_hrf"])
    got = {(r.lat, r.lon, r.hour_start): r for r in R.cell_hourly_pm25_index(spark, odd).collect()}
    assert set(got) == set(g)
    for k, vs in g.items():
        c = float(Decimal(repr(sum(vs) / len(vs))).quantize(Decimal("0.1"), rounding=ROUND_FLOOR))
        band = next((b for b in PM25_BANDS if c <= b[1]), None)
        want = 500 if band is None else int(Decimal((band[3] - band[2]) / (band[1] - band[0]) * (c - band[0]) + band[2]).quantize(Decimal("1"), rounding="ROUND_HALF_UP"))
        assert got[k].pm25_truncated == pytest.approx(c)
        assert got[k].aqi == want
