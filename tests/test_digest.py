import collections
import datetime as dt
import re
import statistics

import brute
import pytest
from tables import approx_bag, rows

from citysense.plans import digest as G

UTC = dt.timezone.utc
# Plain decimal text: sign, digits and a point; board ids like 0000182261E1 stay text.
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def parse_t(s):
    if s is None or not re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y/%m/%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def readings(odd):
    return rows(odd, "digest_readings")


@pytest.fixture(scope="module")
def dnodes(odd):
    return rows(odd, "digest_nodes")


def covering(dnodes, node_id, t, project="chicago"):
    out = []
    for n in dnodes:
        if n["node_id"] != node_id or n["project_id"] != project:
            continue
        s, e = parse_t(n["start_timestamp"]), parse_t(n["end_timestamp"])
        if s is not None and s <= t and (e is None or t < e):
            out.append(n)
    return out


def test_readers_keep_text_and_type_metadata(spark, odd):
    assert G.read_digest_readings(spark, odd).count() == len(rows(odd, "digest_readings"))
    prov = {r.project_id: r for r in G.read_digest_provenance(spark, odd).collect()}
    for r in rows(odd, "digest_provenance"):
        p = prov[r["project_id"]]
        end = parse_t(r["data_end_date"])
        assert p.effective_end == (end or parse_t(r["creation_date"])).replace(tzinfo=None)
    sens = G.read_digest_sensors(spark, odd).collect()
    assert len(sens) == len(rows(odd, "digest_sensors"))
    assert all(s.hrf_min is None or s.hrf_min.as_tuple().exponent == -18 for s in sens)


def test_node_capability_flags(spark):
    from citysense.operators.digest import node_capabilities
    # Descriptions made up for the test.
    cases = [("a", "no bracket", (False, False, False)), ("b", "x [C]", (True, False, False)),
             ("c", "x [AP]", (False, True, True)), ("d", "[CA] [P]", (True, True, True)),
             ("e", "[c] C A", (False, False, False)), ("f", "[]", (False, False, False)),
             ("g", None, (False, False, False))]
    df = spark.createDataFrame([(n, "v", "s", d) for n, d, _ in cases],
                               "node_id string, vsn string, start_timestamp string, description string")
    got = {r.node_id: (r.has_c, r.has_a, r.has_p) for r in node_capabilities(df).collect()}
    assert got == {n: f for n, _, f in cases}


def test_publication_audit_and_backfill(spark, odd, readings, dnodes):
    listed = {n["node_id"] for n in dnodes if n["project_id"] == "chicago"}
    counts = collections.Counter()
    published = []
    for r in readings:
        t = parse_t(r["timestamp"])
        if t is None:
            counts["unparsed_time"] += 1
        elif r["node_id"] not in listed:
            counts["unlisted_node"] += 1
        else:
            cov = covering(dnodes, r["node_id"], t)
            if not cov:
                counts["outside_period"] += 1
            else:
                counts["published"] += 1
                best = sorted(cov, key=lambda n: (-parse_t(n["start_timestamp"]).timestamp(),
                                                  n["vsn"] is not None, n["vsn"] or ""))[0]
                published.append((r, best["vsn"], t))
    got = {r.status: r.n_rows for r in G.publication_audit(spark, odd).collect()}
    assert got == {s: counts.get(s, 0) for s in
                   ("unparsed_time", "unlisted_node", "outside_period", "published")}
    assert sum(got.values()) == len(readings)

    nodes = [(n["vsn"], n["lat"], n["lon"], n["community_area"]) for n in rows(odd, "node_registry")]
    units = {s["sensor_path"]: s["hrf_unit"] for s in rows(odd, "sensor_registry")}
    exp = []
    for r, vsn, t in published:
        parts = (r["subsystem"], r["sensor"], r["parameter"])
        path = None if None in parts else ".".join(parts)
        if not brute.air_quality(path):
            continue
        val = None
        if r["value_hrf"] != "NA" and r["parameter"] != "id" and PLAIN.match(r["value_hrf"]):
            import numpy as np
            from decimal import Decimal
            x = np.float32(Decimal(r["value_hrf"]))
            val = x if np.isfinite(x) else None
        v = brute.round_reading(val)
        ts = int(t.timestamp())
        match = [n for n in nodes if n[0] is not None and n[0] == vsn]
        if not match:
            exp.append((ts, None, path, v, units.get(path), None, None, None))
        for n in match:
            exp.append((ts, n[0], path, v, units.get(path), brute.round_coord(n[1]),
                        brute.round_coord(n[2]), n[3]))
    got = [tuple(r) for r in G.backfill_digest(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_provenance_window_audit(spark, odd, readings):
    p = [r for r in rows(odd, "digest_provenance") if r["project_id"] == "chicago.complete"][0]
    s = parse_t(p["data_start_date"])
    e = parse_t(p["data_end_date"]) or parse_t(p["creation_date"])
    ts = [parse_t(r["timestamp"]) for r in readings]
    exp = (sum(1 for t in ts if t is not None and t < s),
           sum(1 for t in ts if t is not None and s <= t <= e),
           sum(1 for t in ts if t is not None and t > e), sum(1 for t in ts if t is None))
    assert tuple(G.provenance_window_audit(spark, odd).first()) == exp


def test_sorted_export(spark, odd, readings):
    cols = ["timestamp", "node_id", "subsystem", "sensor", "parameter", "value_raw", "value_hrf"]

    def key(r):
        t = parse_t(r["timestamp"])
        return ((t is None, t or dt.datetime.min.replace(tzinfo=UTC)),) + tuple(
            (r[c] is not None, (r[c] or "").encode()) for c in cols)
    exp = [tuple(r[c] for c in cols) for r in sorted(readings, key=key)]
    got = sorted((r.seq,) + tuple(r[c] for c in cols)
                 for r in G.sort_readings_by_time(spark, odd).collect())
    assert [g[0] for g in got] == list(range(1, len(exp) + 1))
    assert [g[1:] for g in got] == exp


def test_uptime_sessions(spark, odd, readings):
    per = collections.defaultdict(list)
    for r in readings:
        t = parse_t(r["timestamp"])
        if t is not None:
            per[r["node_id"]].append(t)
    exp = []
    for node, ts in per.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if (t - prev).total_seconds() > 1800:
                exp.append((node, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        exp.append((node, start, prev, n))
    exp = [(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d) for a, b, c, d in exp]
    got = [tuple(r) for r in G.node_uptime_sessions(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_stuck_runs(spark, odd, readings):
    keys = ("node_id", "subsystem", "sensor", "parameter")
    uniq = {tuple(r.values()): r for r in readings}.values()
    groups = collections.defaultdict(list)
    for r in uniq:
        t = parse_t(r["timestamp"])
        if t is None or r["value_hrf"] == "NA" or r["parameter"] == "id":
            continue
        groups[tuple(r[k] for k in keys)].append((t, r["value_hrf"]))
    exp = []
    for k, items in groups.items():
        items.sort(key=lambda x: (x[0], x[1].encode()))
        run = [items[0]]
        for it in items[1:] + [None]:
            if it is not None and it[1] == run[-1][1]:
                run.append(it)
                continue
            if len(run) >= 10:
                path = None if None in k[1:] else ".".join(k[1:])
                exp.append((k[0], path, run[0][1], run[0][0].replace(tzinfo=None),
                            run[-1][0].replace(tzinfo=None), len(run)))
            if it is not None:
                run = [it]
    got = [tuple(r) for r in G.stuck_sensor_runs(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_robust_outlier_summary(spark, odd, readings):
    per = collections.defaultdict(list)
    for r in readings:
        parts = (r["subsystem"], r["sensor"], r["parameter"])
        if None in parts or r["value_hrf"] == "NA" or r["parameter"] == "id":
            continue
        if not PLAIN.fullmatch(r["value_hrf"]):
            continue
        per[".".join(parts)].append(float(r["value_hrf"]))
    exp = []
    for p, xs in per.items():
        m = statistics.median(xs)
        mad = statistics.median([abs(x - m) for x in xs])
        exp.append((p, len(xs), m, mad, sum(1 for x in xs if abs(x - m) > 5 * mad)))
    got = [tuple(r) for r in G.robust_outlier_summary(spark, odd).collect()]
    assert approx_bag(got, 9) == approx_bag(exp, 9)


def test_node_insert_is_idempotent_and_keeps_stored(spark, odd):
    out = G.insert_nodes_if_absent(spark, odd)
    stored = rows(odd, "node_registry")
    got = {r.node_id: r for r in out.collect()}
    assert out.count() == len(got)
    for s in stored:
        assert tuple(got[s["node_id"]]) == tuple(s.values())
    new_ids = {n["node_id"] for n in rows(odd, "digest_nodes") if n["node_id"] is not None} \
        - {s["node_id"] for s in stored}
    assert set(got) == {s["node_id"] for s in stored} | new_ids


def test_sensor_batch_violations(spark, odd):
    out = {(r.sensor_path, r.reason): r.n_rows for r in G.insert_sensors_unique(spark, odd).collect()}
    batch = collections.Counter()
    for s in rows(odd, "digest_sensors"):
        parts = (s["subsystem"], s["sensor"], s["parameter"])
        batch[None if None in parts else ".".join(parts)] += 1
    stored = {s["sensor_path"] for s in rows(odd, "sensor_registry")}
    exp = {}
    for k, n in batch.items():
        if k is None:
            exp[(k, "null_key")] = n
        if n > 1:
            exp[(k, "repeated_in_batch")] = n
        if k in stored:
            exp[(k, "already_stored")] = n
    assert out == exp


def test_node_insert_twice_adds_nothing(spark, odd):
    from citysense.operators.dimensions import absent_rows, node_rows_from_digest
    stored = spark.read.parquet(f"{odd}/node_registry.parquet")
    raw = spark.read.parquet(f"{odd}/digest_nodes.parquet")
    added = absent_rows(node_rows_from_digest(raw), stored, "node_id")
    after = stored.unionByName(added)
    assert absent_rows(node_rows_from_digest(raw), after, "node_id").count() == 0
    assert after.count() == after.select("node_id").distinct().count()


def test_global_position_spreads_a_heavily_repeated_row(spark):
    from pyspark.sql import functions as F
    from citysense.operators.sequence import with_global_position
    # Rows made up for the test: one value repeated 25 times among singletons.
    data = [("b",)] * 25 + [("a",), ("c",), (None,), ("d",)]
    df = spark.createDataFrame(data, "x string")
    out = with_global_position(df, [F.col("x").asc_nulls_first()], "seq", num_partitions=4)
    rows = out.collect()
    assert sorted(r.seq for r in rows) == list(range(1, 30))
    by_seq = {r.seq: r.x for r in rows}
    assert [by_seq[i] for i in range(1, 30)] == [None, "a"] + ["b"] * 25 + ["c", "d"]
    parts = out.rdd.glom().map(lambda p: [r.seq for r in p]).collect()
    flat = [s for p in parts for s in p]
    assert flat == sorted(flat)
    assert sum(any(by_seq[i] == "b" for i in p) for p in parts) > 1


def test_board_ids_never_become_numbers(spark):
    from citysense.operators.digest import typed_readings
    # Readings made up for the test: board ids under odd parameter spellings.
    rows = [("2026/01/05 00:00:00", "n", "chemsense", "board", "Concentration", "x", "0000182261E1"),
            ("2026/01/05 00:00:00", "n", "metsense", "board", "", "x", "0000192875E5"),
            ("2026/01/05 00:00:00", "n", "metsense", "board", "id", "x", "000018141E10"),
            ("2026/01/05 00:00:00", "n", "metsense", "thx20", "temperature", "x", "-1.50"),
            ("2026/01/05 00:00:00", "n", "metsense", "thx20", "temperature", "x", "NA")]
    df = spark.createDataFrame(rows, "timestamp string, node_id string, subsystem string, sensor string, "
                                     "parameter string, value_raw string, value_hrf string")
    assert [r.value for r in typed_readings(df).collect()] == [None, None, None, -1.5, None]


def test_numbers_may_have_any_white_space_around_them(spark):
    from citysense.sources.digest import NODE_COLUMNS, typed_nodes
    # A node made up for the test.
    row = dict.fromkeys(NODE_COLUMNS, "x") | {"lat": "\t41.5\n", "lon": "\r\n -87.25 "}
    got = typed_nodes(spark.createDataFrame([tuple(row[c] for c in NODE_COLUMNS)], ", ".join(f"{c} string" for c in NODE_COLUMNS))).first()
    assert (float(got.lat), float(got.lon)) == (41.5, -87.25)


def test_digest_files_keep_order_texts_and_nulls(spark, tmp_dir):
    from citysense.sinks.digest_files import read_digest_in_order, read_digest_part, write_digest
    from citysense.sources.digest import NODE_COLUMNS, READING_COLUMNS, SENSOR_COLUMNS
    # Readings made up for the test: texts that CSV could change, repeats, and one time many times.
    odd_texts = [None, "", " pad ", 'quo"te', "a,b", "line\nbreak", "line\r\nbreak", "NA", "back\\slash", "\\N", "é"]
    rows = [(f"2026/01/05 00:00:{i % 7:02d}", "n1", "s", text, "p", None, str(i // 20)) for i, text in enumerate(odd_texts * 20)] * 2
    text_table = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    nodes, sensors = text_table([tuple("abcdefghi")], NODE_COLUMNS), text_table([tuple("abcdefg") + (None,)], SENSOR_COLUMNS)
    write_digest(text_table(rows, READING_COLUMNS).repartition(5), nodes, sensors, "town", tmp_dir, num_files=6)
    key = lambda r: tuple((v is not None, (v or "").encode()) for v in r)
    got = sorted(read_digest_in_order(spark, tmp_dir).collect(), key=lambda r: r.seq)
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(sorted(rows, key=key), 1)]
    assert read_digest_part(spark, tmp_dir, "data").select("_metadata.file_name").distinct().count() > 3
    assert read_digest_part(spark, tmp_dir, "nodes").collect() == nodes.collect()
    assert read_digest_part(spark, tmp_dir, "sensors").collect() == sensors.collect()
    about = read_digest_part(spark, tmp_dir, "provenance").first()
    assert (about.project_id, about.data_start_date, about.data_end_date) == ("town", "2026/01/05 00:00:00", "2026/01/05 00:00:06")


def test_digest_without_readings(spark, tmp_dir):
    from citysense.sinks.digest_files import read_digest_in_order, write_digest
    from citysense.sources.digest import READING_COLUMNS
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in READING_COLUMNS))
    write_digest(none, none, none, "town", tmp_dir)
    assert read_digest_in_order(spark, tmp_dir).collect() == []


def test_conversion_spreads_one_file_over_tasks(spark, tmp_dir):
    stored = [("2018/01/01 00:%02d:%02d" % divmod(i, 60), f"n{i % 7}", "metsense", "tmp112", "temperature", "1", str(i)) for i in range(2000)]
    columns = ["timestamp", "node_id", "subsystem", "sensor", "parameter", "value_raw", "value_hrf"]
    spark.createDataFrame(stored, columns).coalesce(1).write.parquet(f"{tmp_dir}/digest_readings.parquet")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # merges tasks with as few rows as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        table = G.convert_digest_to_parquet(spark, tmp_dir)
    finally:
        spark.conf.set(setting, before)
    assert len(table.inputFiles()) > 1
    assert sorted(r.value for r in table.collect()) == list(range(2000))
