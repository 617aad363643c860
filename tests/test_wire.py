import collections

import brute
import pytest
from pyspark.sql import functions as F

from citysense.functions.wire import round_reading
from citysense.operators.enrich import enrich_messages, parse_messages, rejected_readings

# Payloads made up for the test: each exercises one decoding rule.
PAYLOADS = [
    b'{"ts":1569931200,"node_id":"004","sensor_path":"chemsense.co.concentration","value_hrf":0.456}',
    b'{"ts":1,"ts":2,"node_id":"a","sensor_path":"p","value_hrf":1.2e17}',
    b'{"ts":1,"node_id":"a","sensor_path":"p","value_hrf":NaN}',
    b'{"ts":"12","node_id":null,"sensor_path":"p","value_hrf":"  3.5"}',
    b'{"ts":1768878374.0,"node_id":" 00a","sensor_path":"chemsense.x","value_hrf":"NA"}',
    b'{"ts":"2026-02-21T11:59:44","node_id":"01E","sensor_path":"metsense.bpx3.pressure"}',
    b'{"value_hrf":"1013.7438","sensor_path":"chemsense.o3.concentration","node_id":"014","ts":-5}',
    b'{"ts":1,"node_id":"\xff011","sensor_path":"chemsense.co.concentration","value_hrf":0.607}',
    b'{"ts":1,"node_id":"a","sensor_pa',
    b'[1,2]',
    b'{"ts":7,"node_id":"a","sensor_path":"alphasense.opc_n2.pm2_5","value_hrf":1e39}',
    b'{"ts":8,"node_id":"a","sensor_path":"alphasense.opcXn2.pm1","value_hrf":"0x10"}',
    b'{"ts":9,"node_id":"b","sensor_path":"chemsense.a","value_hrf":-2.675,"note":"\\"ts\\" again"}',
    b'{"ts":99999999999999999999,"node_id":"b","sensor_path":"chemsense.a","value_hrf":1}',
    None,
]


def _messages(spark, payloads):
    rows = [("obs-stream", 0, i, v) for i, v in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_parse_matches_plain_python(spark):
    got = {r.offset: (r.ts, r.node_id, r.sensor_path, r.value_hrf)
           for r in parse_messages(_messages(spark, PAYLOADS)).collect()}
    for i, p in enumerate(PAYLOADS):
        e = brute.parse_payload(p)
        g = got[i]
        assert g[:3] == e[:3], (p, g, e)
        assert (g[3] is None) == (e[3] is None), (p, g, e)
        if e[3] is not None:
            assert g[3] == float(e[3])


def test_parse_on_dirty_tables(spark, odd):
    from tables import topic_rows
    from citysense.plans.observations import parse_wire_messages
    expected = {(r["partition"], r["offset"]): brute.parse_payload(r["value"])
                for r in topic_rows(odd)}
    got = parse_wire_messages(spark, odd).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.partition, r.offset)]
        assert (r.ts, r.node_id, r.sensor_path) == e[:3]
        assert (r.value_hrf is None and e[3] is None) or r.value_hrf == float(e[3])


@pytest.mark.parametrize("x,expected", [(2.675, 2.67), (2.665, 2.66), (-0.125, -0.13),
                                        (0.456, 0.46), (1e16, None), (-1.005, -1.0)])
def test_round_reading_uses_32_bit_value(spark, x, expected):
    df = spark.createDataFrame([(x,)], "v float")
    assert df.select(round_reading(F.col("v"))).first()[0] == expected


# Golden case: twelve messages made up for the test (line 11 cut short on purpose).
GOLDEN = [
    b'{"ts":1569931200,"node_id":"004","sensor_path":"chemsense.co.concentration","value_hrf":0.456}',
    b'{"ts":1569931201,"node_id":"00D","sensor_path":"alphasense.opc_n2.pm2_5","value_hrf":2.675}',
    b'{"ts":1569931202,"node_id":"004","sensor_path":"metsense.htu21d.temperature","value_hrf":24.1}',
    b'{"ts":1569931203,"node_id":"FFF","sensor_path":"chemsense.co.concentration","value_hrf":-0.125}',
    b'{"ts":1569931204,"node_id":"004","sensor_path":"chemsense.o3.concentration","value_hrf":"1.5"}',
    b'{"ts":1569931205,"node_id":"004","sensor_path":"chemsense.co.concentration","value_hrf":"NA"}',
    b'{"ts":1569931206,"node_id":"004","sensor_path":"alphasense.opcXn2.pm1","value_hrf":3}',
    b'{"ts":1569931207,"node_id":"004","sensor_path":"Chemsense.co.concentration","value_hrf":3}',
    b'{"ts":1569931208,"node_id":"010","sensor_path":"chemsense.co.concentration","value_hrf":7}',
    b'{"ts":"soon","node_id":"004","sensor_path":"chemsense.co.concentration","value_hrf":1}',
    b'{"ts":1569931210,"node_id":"004","sensor_path":"chemsense.co',
    b'{"ts":1569931200,"node_id":"004","sensor_path":"chemsense.co.concentration","value_hrf":0.456}',
]
GOLDEN_NODES = [("n1", "004", "41.878377", "-87.627678", "Loop"),
                ("n2", "00D", "41.810342", "-87.590228", "Kenwood"),
                ("n3", "010", "41.891964", "-87.611603", "Near North Side"),
                ("n4", "010", "41.885000", "-87.625000", "Loop")]
GOLDEN_EXPECTED = [
    (1569931200, "004", "chemsense.co.concentration", 0.46, "ppm", 41.88, -87.63, "Loop"),
    (1569931201, "00D", "alphasense.opc_n2.pm2_5", 2.67, "ug/m3", 41.81, -87.59, "Kenwood"),
    (1569931203, None, "chemsense.co.concentration", -0.13, "ppm", None, None, None),
    (1569931204, "004", "chemsense.o3.concentration", 1.5, None, 41.88, -87.63, "Loop"),
    (1569931205, "004", "chemsense.co.concentration", None, "ppm", 41.88, -87.63, "Loop"),
    (1569931206, "004", "alphasense.opcXn2.pm1", 3.0, None, 41.88, -87.63, "Loop"),
    (1569931208, "010", "chemsense.co.concentration", 7.0, "ppm", 41.89, -87.61, "Near North Side"),
    (1569931208, "010", "chemsense.co.concentration", 7.0, "ppm", 41.89, -87.63, "Loop"),
    (1569931200, "004", "chemsense.co.concentration", 0.46, "ppm", 41.88, -87.63, "Loop"),
]


def _golden_dims(spark):
    nodes = spark.createDataFrame(GOLDEN_NODES, "node_id string, vsn string, lat string, lon string, community_area string") \
        .select("node_id", "vsn", F.col("lat").cast("decimal(9,6)").alias("lat"),
                F.col("lon").cast("decimal(9,6)").alias("lon"), "community_area",
                F.lit(None).cast("string").alias("description"))
    sensors = spark.createDataFrame(
        [("chemsense.co.concentration", "ppm"), ("alphasense.opc_n2.pm2_5", "ug/m3")],
        "sensor_path string, hrf_unit string")
    return nodes, sensors


def test_golden_enrichment(spark):
    nodes, sensors = _golden_dims(spark)
    got = enrich_messages(_messages(spark, GOLDEN), nodes, sensors).collect()
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(GOLDEN_EXPECTED)


def test_golden_rejects(spark):
    got = rejected_readings(_messages(spark, GOLDEN)).collect()
    assert [(r.offset, r.reason) for r in got] == [(9, "ts_missing")]
    assert got[0].payload == GOLDEN[9].decode()


def test_only_one_complete_object_counts(spark):
    # Deliberately malformed or repetitive payloads, made up for the test.
    whole = '{"ts": 5, "node_id": "a"}'
    values = [f"{whole} tail", whole + whole, f"{whole},{whole}", f"[{whole}]", "{'ts': 5}", '{"ts": null, "ts": 5}',
              '{"ts": "5\\n"}', f" {whole} ", "", "null"]
    got = [r.ts for r in parse_messages(_messages(spark, [v.encode() for v in values])).orderBy("offset").collect()]
    assert got == [None, None, None, None, None, None, None, 5, None, None]


def test_decoding_matches_plain_python_on_generated_payloads(spark):
    import json as _json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    scalar = st.one_of(st.integers(-10**12, 10**12), st.text(max_size=6), st.none(),
                       st.sampled_from(["NA", "1.5", " 2", "1e3"]))
    # Float literals only as values: as text fields they come back in normalised form.
    number = st.one_of(scalar, st.floats(allow_nan=False, width=32))
    field = st.one_of(
        st.tuples(st.sampled_from(["ts", "node_id", "sensor_path", "note"]), scalar),
        st.tuples(st.just("value_hrf"), number))

    def encode(pairs, cut, nan):
        body = ",".join(f"{_json.dumps(k)}:{_json.dumps(v)}" for k, v in pairs)
        text = "{" + body + (',"value_hrf":NaN' if nan else "") + "}"
        return text[:cut].encode() if cut is not None else text.encode()

    # Payloads generated for the test: random key order, repeats, truncation and NaN.
    payload = st.builds(encode, st.lists(field, max_size=7),
                        st.one_of(st.none(), st.integers(0, 40)), st.booleans())

    @settings(max_examples=6, deadline=None)
    @given(st.lists(payload, min_size=1, max_size=60))
    def check(values):
        got = parse_messages(_messages(spark, values)).orderBy("offset").collect()
        for v, r in zip(values, got):
            e = brute.parse_payload(v)
            assert (r.ts, r.node_id, r.sensor_path) == e[:3], (v, r)
            assert (r.value_hrf is None and e[3] is None) or r.value_hrf == float(e[3]), (v, r)

    check()


def test_long_messages_decode(spark):
    # Messages made up for the test: long notes that held off earlier versions of the decoder.
    note = 'x\\"y: NaN, [null,' * 60_000
    head, tail = '{"ts":1,"note":"', '","node_id":"a","sensor_path":null,"sensor_path":"q","value_hrf":'
    texts = [head + note + tail + "NaN}", head + note + tail + "2.5}", head + note + tail + "2.5", '{"a":' + "[NaN," * 9 + "1" + "]" * 9 + ',"ts":3}', head + note]
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    got = {r.i: tuple(r)[1:] for r in parse_messages(spark.createDataFrame(rows, "i int, value binary"), keep=("i",)).collect()}
    assert got == {0: (1, "a", None, None), 1: (1, "a", None, 2.5), 2: (None,) * 4, 3: (3, None, None, None), 4: (None,) * 4}


@pytest.mark.parametrize("tail", ["]", "] tail", "] {}", ",", ",{}", '],{"ts":"1"}', " x", "}"])
def test_text_after_the_object_gives_nulls(spark, tail):
    text = '{"ts":1,"node_id":"a","sensor_path":"p","value_hrf":2}'
    rows = spark.createDataFrame([(0, (text + tail).encode()), (1, (text + " \n").encode())], "i int, value binary")
    got = {r.i: tuple(r)[1:] for r in parse_messages(rows, keep=("i",)).collect()}
    assert got == {0: (None,) * 4, 1: (1, "a", "p", 2.0)}
