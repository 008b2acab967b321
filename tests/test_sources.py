"""JSON topic, state changelog and archive jobs against the plain-Python model."""

import json
import math

from tests import model
from thermoflow.operators import codecs as C
from thermoflow.plans import sources as S


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_json_import_and_quarantine_match_model(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/weather_json.parquet").select("partition_id", "msg_offset", "msg_value").collect()
    expected = {(r.partition_id, r.msg_offset): model.parse_reading_json(r.msg_value) for r in rows}
    got = {(r.partition_id, r.msg_offset): (r.station, r.temperature, r.humidity)
           for r in S.import_readings_json(spark, sf001).collect()}
    bad = {(r.partition_id, r.msg_offset): r.reason for r in S.json_record_quarantine(spark, sf001).collect()}
    assert got.keys() | bad.keys() == expected.keys() and not (got.keys() & bad.keys())
    for k, v in expected.items():
        if isinstance(v, str):
            assert bad[k] == v, k
        else:
            assert all(same(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


def test_json_edge_payloads(spark):
    # Made-up payloads covering each rule of the reading codec.
    payloads = ['{"station":"a"}', '{"station":"a","temperature":"31.5","humidity":2}',
                '{"station":"a","temperature":1,"humidity":2,"x":1}', '{bad', None,
                '{"temperature":1,"humidity":2}', '{"station":"a","station":"b","temperature":3.15E1}',
                '[1]', '{"station":5}', '{"station":"a","temperature":true}', '{"station":"\\u00e9","humidity":"NaN"}']
    df = spark.createDataFrame([(i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)],
                               "msg_offset long, msg_value binary")
    rows = {r.msg_offset: r for r in C.classify_reading_json(df).collect()}
    for i, p in enumerate(payloads):
        want = model.parse_reading_json(None if p is None else p.encode())
        r = rows[i]
        if isinstance(want, str):
            assert r.reason == want, p
        else:
            assert r.reason is None and all(same(a, b) for a, b in zip((r.station, r.temperature, r.humidity), want)), p


def test_json_export_round_trips(spark):
    df = spark.createDataFrame([("north", 95.0, 60.0), ("a", 95.0, float("nan")), ('q"\\', 1e7, 1e-4)],
                               "station string, temperature double, humidity double")
    out = C.export_readings_json(df).collect()
    assert out[0].value == '{"station":"north","temperature":95.0,"humidity":60.0}'
    assert out[1].value == '{"station":"a","temperature":95.0,"humidity":"NaN"}'
    back = spark.createDataFrame([(bytearray(r.value.encode()),) for r in out], "msg_value binary")
    again = C.import_readings_json(back, keep=[]).collect()
    for src, r in zip(df.collect(), again):
        assert all(same(a, b) for a, b in zip(src, r))


def _model_changelog(spark, tables_dir):
    out = []
    for r in spark.read.parquet(f"{tables_dir}/state_changelog.parquet").collect():
        if r.msg_key is None or r.msg_value is None:
            continue
        try:
            obj = json.loads(model.decode(r.msg_value))
        except ValueError:
            continue
        if not isinstance(obj, dict) or set(obj) - {"count", "temperatures", "humidities"}:
            continue
        vals = []
        for name in ("count", "temperatures", "humidities"):
            v = obj.get(name)
            if v is None:
                vals.append(0.0)
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                vals.append(float(v))
            elif isinstance(v, str) and model.number(v) is not None:
                vals.append(model.number(v))
            else:
                vals = None
                break
        if vals is None or not math.isfinite(vals[0]) or vals[0] != int(vals[0]) or vals[0] < 1:
            continue
        out.append((model.decode(r.msg_key), r.partition_id, r.msg_offset, r.msg_ts, int(vals[0]), vals[1], vals[2]))
    return out


def test_latest_state_matches_model(spark, sf001):
    recs = _model_changelog(spark, sf001)
    assert len(recs) == S.import_totals_json(spark, sf001).count()
    best = {}
    for st, p, o, ts, n, t, h in recs:
        cur = best.get((st, p))
        if cur is None or o > cur[0]:
            best[(st, p)] = (o, ts, n, t, h)
    latest = {}
    for (st, p), (o, ts, n, t, h) in best.items():
        cur = latest.get(st)
        if cur is None or (ts, p) > cur[0]:
            latest[st] = ((ts, p), n, t, h)
    got = {r.station: (r["count"], r.temperatures, r.humidities) for r in S.latest_station_state(spark, sf001).collect()}
    assert got.keys() == latest.keys()
    for st, (_, n, t, h) in latest.items():
        assert got[st][0] == n and same(got[st][1], t) and same(got[st][2], h)


def test_archive_lines_match_model(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/weather_files.parquet").collect()
    expected = {(r.file_path, r.line_no): model.parse_line(r.line_text) for r in rows}
    got = {(r.file_path, r.line_no): (r.station, r.temperature, r.humidity)
           for r in S.parse_archive_lines(spark, sf001).collect()}
    assert got.keys() == {k for k, v in expected.items() if isinstance(v, tuple)}
    audit = {r.file_path: r for r in S.archive_file_audit(spark, sf001).collect()}
    assert sum(a.lines for a in audit.values()) == len(rows)
    assert sum(a.readings for a in audit.values()) == len(got)


def test_archive_lines_parsed_or_quarantined_once(spark, sf001):
    total = spark.read.parquet(f"{sf001}/weather_files.parquet").count()
    good = S.parse_archive_lines(spark, sf001).select("file_path", "line_no")
    bad = S.archive_quarantine(spark, sf001).select("file_path", "line_no")
    assert good.count() + bad.count() == total
    assert good.union(bad).distinct().count() == total
    reasons = {r.reason for r in S.archive_quarantine(spark, sf001).select("reason").distinct().collect()}
    assert reasons <= {"too_few_fields", "bad_temperature", "bad_humidity"}
