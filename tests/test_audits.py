"""Order-dependent jobs, audits and statistics against brute-force pandas versions."""

import json
import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from tests import model
from thermoflow.plans import audits as A
from thermoflow.plans import readings as P


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return spark.read.parquet(f"{sf001}/weather_data.parquet").toPandas()


@pytest.fixture(scope="module")
def readings(topic):
    rows = []
    for r in topic.itertuples():
        v = model.parse_line(model.decode(r.msg_value))
        if isinstance(v, tuple):
            rows.append((r.partition_id, r.msg_offset, r.msg_ts, *v))
    return pd.DataFrame(rows, columns=["partition_id", "msg_offset", "msg_ts", "station", "temperature", "humidity"])


@pytest.fixture(scope="module")
def hot(readings):
    h = readings[readings.temperature.map(model.is_hot)].copy()
    h["temperature"] = h.temperature.map(model.fahrenheit)
    return h


def test_update_history_is_running_totals(spark, sf001, hot):
    got = P.station_update_history(spark, sf001).toPandas().set_index(["partition_id", "msg_offset"]).sort_index()
    exp = hot.sort_values(["station", "msg_ts", "partition_id", "msg_offset"]).copy()
    g = exp.groupby("station")
    exp["count"] = g.cumcount() + 1
    # Plain running sums (pandas' compensated cumsum turns inf + x into NaN).
    exp["temperatures"] = g.temperature.transform(lambda s: np.cumsum(s.to_numpy()))
    exp["humidities"] = g.humidity.transform(lambda s: np.cumsum(s.to_numpy()))
    exp = exp.set_index(["partition_id", "msg_offset"]).sort_index()
    assert (got["count"] == exp["count"]).all()
    assert np.allclose(got.temperatures, exp.temperatures, rtol=1e-9, equal_nan=True)
    assert np.allclose(got.humidities, exp.humidities, rtol=1e-9, equal_nan=True)


def test_late_records_and_offset_gaps(spark, sf001, topic):
    t = topic.sort_values(["partition_id", "msg_offset"])
    late, gaps = {}, set()
    for _, part in t.groupby("partition_id"):
        seen = None
        prev = None
        for r in part.itertuples():
            ms = int(r.msg_ts.value // 1_000_000)
            if seen is not None and seen - ms > 3_600_000:
                late[(r.partition_id, r.msg_offset)] = seen - ms
            seen = ms if seen is None else max(seen, ms)
            if prev is not None and r.msg_offset - prev > 1:
                gaps.add((r.partition_id, prev, r.msg_offset))
            prev = r.msg_offset
    got = {(r.partition_id, r.msg_offset): r.lateness_ms for r in A.late_record_report(spark, sf001).collect()}
    assert got == late
    got_gaps = {(r.partition_id, r.after_offset, r.before_offset) for r in A.offset_gap_report(spark, sf001).collect()}
    assert got_gaps == gaps


def test_outage_sessions(spark, sf001, readings):
    exp = set()
    for st, g in readings.groupby("station"):
        ts = sorted(g.msg_ts)
        start, last, n = ts[0], ts[0], 0
        for x in ts:
            if (x - last).total_seconds() > 6 * 3600:
                exp.add((st, start, last, n))
                start, n = x, 0
            last = x
            n += 1
        exp.add((st, start, last, n))
    got = {(r.station, pd.Timestamp(r.session_start, tz="UTC"), pd.Timestamp(r.session_end, tz="UTC"), r.readings)
           for r in A.station_outage_sessions(spark, sf001).collect()}
    norm = {(s, a.tz_convert("UTC") if a.tzinfo else a.tz_localize("UTC"),
             b.tz_convert("UTC") if b.tzinfo else b.tz_localize("UTC"), n) for s, a, b, n in exp}
    assert got == norm


def test_median_quantiles_and_heavy_hitters(spark, sf001, hot, readings):
    med = {r.station: r for r in A.exact_hot_temperature_median(spark, sf001).collect()}
    q = {r.station: r for r in A.approx_hot_temperature_quantiles(spark, sf001).collect()}
    for st, g in hot.groupby("station"):
        vals = np.sort(g.temperature.to_numpy())
        n = len(vals)
        m = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert med[st]["count"] == n
        assert med[st].median == pytest.approx(m, rel=1e-12) or (math.isinf(m) and math.isinf(med[st].median))
        for p, frac in (("p50", 0.5), ("p95", 0.95)):
            v = q[st][p]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo < hi and lo <= frac * n + 0.01 * n + 1 and hi >= frac * n - 0.01 * n - 1
    total = len(readings)
    counts = readings.groupby("station").size()
    hh = {r.station: r.readings_estimate for r in A.heavy_hitter_stations_approx(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= set(hh)
    assert all(counts[s] >= 0.005 * total and abs(hh[s] - counts[s]) <= 0.005 * total for s in hh)


def test_regression_and_name_variants(spark, sf001, readings):
    reg = {r.station: r for r in A.station_humidity_regression(spark, sf001).collect()}
    fin = readings[np.isfinite(readings.temperature) & np.isfinite(readings.humidity)]
    for st, g in fin.groupby("station"):
        if len(g) < 3 or g.temperature.var(ddof=0) == 0:
            assert st not in reg
            continue
        slope, intercept = np.polyfit(g.temperature, g.humidity, 1)
        assert reg[st].slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert reg[st].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)

    def fold(s):
        return unicodedata.normalize("NFKC", s).strip().casefold()
    names = readings.groupby("station").size()
    folds = pd.Series({s: fold(s) for s in names.index})
    shared = folds[folds.duplicated(keep=False)]
    got = {r.station: (r.folded, r.readings) for r in A.station_name_variants(spark, sf001).collect()}
    assert got == {s: (f, names[s]) for s, f in shared.items()}


def test_duplicates_and_dedup_totals(spark, sf001, topic):
    def plain(b):
        return None if b is None else bytes(b)
    copies, hot = {}, {}
    for r in topic.itertuples():
        copies.setdefault((r.partition_id, plain(r.msg_key), plain(r.msg_value), r.msg_ts), []).append(r.msg_offset)
    got = {(r.partition_id, r.first_offset, r.last_offset, r.copies) for r in A.duplicate_record_report(spark, sf001).collect()}
    assert got == {(k[0], min(v), max(v), len(v)) for k, v in copies.items() if len(v) > 1}
    for _, _, value, _ in copies:
        v = model.parse_line(model.decode(value))
        if isinstance(v, tuple) and model.is_hot(v[1]):
            hot[v[0]] = hot.get(v[0], 0) + 1
    assert {r.station: r["count"] for r in P.station_totals_deduplicated(spark, sf001).collect()} == hot


def close(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9, nan_ok=True)


def test_extremes_and_last_seen(spark, sf001, readings, topic):
    ext = {r.station: r for r in A.station_extremes(spark, sf001).collect()}
    seen = {r.station: r for r in A.station_last_seen(spark, sf001).collect()}
    end = topic.msg_ts.max()
    groups = readings.groupby("station")
    assert ext.keys() == seen.keys() == set(groups.groups)
    for st, g in groups:
        t, h, r = g.temperature.dropna(), g.humidity.dropna(), ext[st]
        assert r.readings == seen[st].readings == len(g)
        want = [f(x) if len(x) else None for x in (t, h) for f in (min, max)]
        assert [r.min_celsius, r.max_celsius, r.min_humidity, r.max_humidity] == want
        assert seen[st].silent_hours == pytest.approx((end - g.msg_ts.max()).total_seconds() / 3600)


def test_sliding_means_cover_every_window(spark, sf001, hot):
    hours = hot.msg_ts.dt.floor("h")
    expected = {}
    for st, hour, t in zip(hot.station, hours, hot.temperature):
        for back in range(24):
            slot = expected.setdefault((st, (hour - pd.Timedelta(hours=back)).value), [0, 0.0])
            slot[0] += 1
            slot[1] += t
    got = A.sliding_daily_station_means(spark, sf001).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        n, total = expected[r.station, pd.Timestamp(r.window_start).value]
        assert r.hot_readings == n and close(r.mean_temperature, total / n)


def test_anomalies_and_poisoned_means(spark, sf001, readings, hot):
    fin = readings[np.isfinite(readings.temperature)]
    by = fin.groupby("station").temperature
    z = (fin.temperature - by.transform("mean")) / by.transform(lambda s: s.std(ddof=0))
    flagged = fin[z.abs() > 4]
    got = {(r.partition_id, r.msg_offset) for r in A.reading_anomaly_flags(spark, sf001).collect()}
    assert got == set(zip(flagged.partition_id, flagged.msg_offset))
    bad = hot[~np.isfinite(hot.temperature) | ~np.isfinite(hot.humidity)].groupby("station").size()
    poisoned = {r.station: r.bad_readings for r in A.poisoned_station_means(spark, sf001).collect()}
    assert poisoned == bad.to_dict()


def test_throughput_counts_bytes_and_malformed_records(spark, sf001, topic):
    expected = {}
    for r in topic.itertuples():
        slot = expected.setdefault((r.partition_id, r.msg_ts.floor("h").value), [0, 0, 0])
        slot[0] += 1
        slot[1] += len(r.msg_value or b"")
        slot[2] += isinstance(model.parse_line(model.decode(r.msg_value)), str)
    got = A.topic_throughput_hourly(spark, sf001).toPandas()
    assert {(r.partition_id, pd.Timestamp(r.hour).value): [r.records, r.value_bytes, r.malformed]
            for r in got.itertuples()} == expected


def test_exports_and_decoded_records(spark, sf001, readings, topic):
    lines = {(r.partition_id, r.msg_offset): (r.key, r.value) for r in P.export_reading_lines(spark, sf001).collect()}
    assert lines == {(r.partition_id, r.msg_offset): (
        r.station, f"{r.station},{model.fixed2(r.temperature)},{model.fixed2(r.humidity)}") for r in readings.itertuples()}
    records = {(r.partition_id, r.msg_offset): (r.key, r.value) for r in P.read_weather_records(spark, sf001).collect()}
    assert records == {(r.partition_id, r.msg_offset): (model.decode(r.msg_key), model.decode(r.msg_value))
                       for r in topic.itertuples()}
    totals = {r.station: r for r in P.station_totals_exact(spark, sf001).collect()}
    for r in P.export_totals_json(spark, sf001).collect():
        stored, want = json.loads(r.value), totals[r.key]
        assert stored["count"] == want["count"]
        assert close(float(stored["temperatures"]), want.temperatures) and close(float(stored["humidities"]), want.humidities)


def test_stage_counts_agree_with_trace(spark, sf001):
    counts = {r.stage: r.rows for r in P.stage_counts(spark, sf001).collect()}
    trace = P.stage_trace(spark, sf001).groupBy("stage").count().collect()
    assert counts == {r.stage: r["count"] for r in trace}
    assert counts["READ"] == spark.read.parquet(f"{sf001}/weather_data.parquet").count()
