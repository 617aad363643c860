"""Plain-Python versions of the decoding and enrichment rules.

They run row by row on small inputs and serve as the expected result for the
Spark jobs; they are deliberately simple rather than fast.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

INTEGER = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ("ts", "node_id", "sensor_path", "value_hrf")


def _first_pairs(pairs):
    out = {}
    for k, v in pairs:
        if k not in out:
            out[k] = v
    return out


class _Raw(str):
    pass


def field_text(v):
    if v is None:
        return None
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def parse_payload(value: bytes | None):
    """(ts, node_id, sensor_path, value_hrf as float32 or None)."""
    if value is None:
        return (None, None, None, None)
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, object_pairs_hook=_first_pairs,
                         parse_float=_Raw, parse_int=_Raw,
                         parse_constant=lambda c: _Raw(c))
    except ValueError:
        return (None, None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None, None)
    f = {k: field_text(obj.get(k)) for k in FIELDS}
    ts = int(f["ts"]) if f["ts"] is not None and INTEGER.fullmatch(f["ts"]) else None
    if ts is not None and not (-2**63 <= ts < 2**63):
        ts = None
    v = f["value_hrf"]
    val = None
    if v is not None and DECIMAL.fullmatch(v):
        x = np.float32(Decimal(v)) if abs(Decimal(v)) < Decimal("1e39") else np.float32("inf")
        if np.isfinite(x):
            val = x
    return (ts, f["node_id"], f["sensor_path"], val)


def like(path, pattern):
    if path is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, path, flags=re.S) is not None


def air_quality(path):
    return like(path, "chemsense.%") or like(path, "alphasense.opc_n2.pm%")


def round_reading(x):
    if x is None:
        return None
    d = Decimal(float(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal("1e16"):
        return None
    return float(d)


def round_coord(d):
    if d is None:
        return None
    return float(Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def enrich_rows(messages, nodes, sensors):
    """messages: list of bytes; nodes: (vsn, lat, lon, area); sensors: {path: unit}."""
    out = []
    for m in messages:
        ts, node, path, val = parse_payload(m)
        if ts is None or not air_quality(path):
            continue
        v = round_reading(val)
        matches = [n for n in nodes if n[0] is not None and n[0] == node]
        unit = sensors.get(path)
        if not matches:
            out.append((ts, None, path, v, unit, None, None, None))
        for vsn, lat, lon, area in matches:
            out.append((ts, vsn, path, v, unit, round_coord(lat), round_coord(lon), area))
    return out


def isclose(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b
