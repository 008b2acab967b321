"""A plain-Python model of the reading rules, used as a brute-force check.

It follows the written rules directly, record by record, with no Spark.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
                    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)")


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def number(s):
    t = java_trim(s)
    if not NUMBER.fullmatch(t):
        return None
    sign = -1.0 if t.startswith("-") else 1.0
    body = t.lstrip("+-")
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return sign * float("inf")
    if body[-1] in "fFdD":
        body = body[:-1]
    if body[:2].lower() == "0x":
        return sign * float.fromhex(body)
    return sign * float(body)


def parse_line(line):
    """(station, celsius, humidity) or the reason string."""
    if line is None:
        return "null_value"
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return "too_few_fields"
    t = number(fields[1])
    if t is None:
        return "bad_temperature"
    h = number(fields[2])
    if h is None:
        return "bad_humidity"
    return fields[0], t, h


def is_hot(c, threshold=30.0):
    return not math.isnan(c) and c > threshold


def fahrenheit(c):
    return ((c * 9) / 5) + 32


def fixed2(x):
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def sentence(station, mt, mh):
    return f"station: {station}, MT: {fixed2(mt)} Fah, MH: {fixed2(mh)} %"


def totals(readings):
    """station -> [count, temperature sum, humidity sum] over hot readings in Fahrenheit."""
    out = {}
    for station, c, h in readings:
        if is_hot(c):
            acc = out.setdefault(station, [0, 0.0, 0.0])
            acc[0] += 1
            acc[1] += fahrenheit(c)
            acc[2] += h
    return out


def near_boundary(x, rel=1e-9):
    """True when two-decimal rounding of x could go either way within ``rel``."""
    if not math.isfinite(x):
        return False
    scaled = abs(x) * 100
    frac = scaled - math.floor(scaled)
    return abs(frac - 0.5) <= max(rel * scaled, 1e-12) + 1e-9


JSON_FIELDS = {"station", "temperature", "humidity"}


def _reject(token):
    raise ValueError(token)


def parse_reading_json(raw):
    """(station, celsius, humidity) or the reason string."""
    if raw is None:
        return "null_value"
    text = decode(raw)
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    if set(obj) - JSON_FIELDS:
        return "unknown_field"
    station = obj.get("station")
    if not isinstance(station, str):
        return "no_station"
    values = []
    for name in ("temperature", "humidity"):
        v = obj.get(name)
        if v is None:
            values.append(0.0)
        elif isinstance(v, bool):
            return "bad_number"
        elif isinstance(v, (int, float)):
            values.append(float(v))
        elif isinstance(v, str) and number(v) is not None:
            values.append(number(v))
        else:
            return "bad_number"
    return station, values[0], values[1]


def same_sentences(found, means):
    """Check sentences by station against means; only where rounding could go either way may they differ."""
    assert found.keys() == means.keys()
    for station, (t, h) in means.items():
        if not near_boundary(t) and not near_boundary(h):
            assert found[station] == sentence(station, t, h)
