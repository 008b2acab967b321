"""Jobs on temperatures over time against plain-Python versions, reading by reading."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tests import model
from thermoflow.operators import climate
from thermoflow.plans import climate as jobs

HOUR, DAY = 3600.0, 86400.0
EPOCH = dt.datetime(1970, 1, 1)
SCHEMA = "station string, msg_ts timestamp, partition_id int, msg_offset long, temperature double"


def seconds(ts):
    return (ts - EPOCH) / dt.timedelta(seconds=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def by_station(spark, tables_dir):
    """station -> its readings (time, partition, offset, celsius) in time order."""
    out = defaultdict(list)
    for r in spark.read.parquet(f"{tables_dir}/weather_data.parquet").collect():
        v = model.parse_line(model.decode(r.msg_value))
        if isinstance(v, tuple):
            out[v[0]].append((r.msg_ts, r.partition_id, r.msg_offset, v[1]))
    return {station: sorted(rows, key=lambda x: x[:3]) for station, rows in out.items()}


def heat_by_day(rows):
    """day -> [known, hot, degree] hours, every line cut at midnight and at 30 degrees."""
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    rows = [(seconds(ts), c) for ts, _, _, c in rows if math.isfinite(c)]
    for (t0, c0), (t1, c1) in zip(rows, rows[1:]):
        if not 0 < t1 - t0 <= 6 * HOUR:
            continue
        cuts = {t0, t1} | {d * DAY for d in range(int(t0 // DAY) + 1, int(t1 // DAY) + 1)}
        if (c0 - 30) * (c1 - 30) < 0:
            cuts.add(t0 + (t1 - t0) * (30 - c0) / (c1 - c0))
        cuts = sorted(c for c in cuts if t0 <= c <= t1)
        for a, b in zip(cuts, cuts[1:]):
            height = c0 + (c1 - c0) * ((a + b) / 2 - t0) / (t1 - t0) - 30
            slot = out[dt.date(1970, 1, 1) + dt.timedelta(days=(a + b) / 2 // DAY)]
            slot[0] += (b - a) / HOUR
            if height > 0:
                slot[1] += (b - a) / HOUR
                slot[2] += (b - a) / HOUR * height
    return out


def test_heat_load(spark, tables_dir, by_station):
    expected = {(s, day): v for s, rows in by_station.items() for day, v in heat_by_day(rows).items()}
    got = {(r.station, r.day): (r.known_hours, r.hot_hours, r.degree_hours)
           for r in jobs.station_heat_load(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-6), key


def test_heat_is_cut_at_midnight_and_at_the_threshold(spark):
    at = dt.datetime(2026, 3, 1, 22)
    rows = [("a", at, 0, 0, 20.0), ("a", at + dt.timedelta(hours=4), 0, 1, 40.0),  # crosses both at once
            ("a", at + dt.timedelta(hours=4), 1, 0, 31.0), ("a", at + dt.timedelta(hours=4, seconds=30), 0, 2, 31.0),
            ("a", at + dt.timedelta(hours=11), 0, 3, 50.0),  # after a silence
            ("b", at, 0, 4, 30.0), ("b", at + dt.timedelta(hours=1), 0, 5, 30.0), ("c", at, 0, 6, 50.0)]
    got = climate.heat_load(spark.createDataFrame(rows, SCHEMA)).orderBy("station", "day").collect()
    assert [(r.station, r.day.day) for r in got] == [("a", 1), ("a", 2), ("b", 1)]
    half_minute = 30 / 3600
    for r, values in zip(got, [(2, 0, 0), (2 + half_minute, 2 + half_minute, 10 + half_minute), (1, 0, 0)], strict=True):
        assert (r.known_hours, r.hot_hours, r.degree_hours) == pytest.approx(values, abs=1e-9)


def test_hot_stations(spark, tables_dir, by_station):
    hour = dt.timedelta(hours=1)
    def start(ts):
        return ts.replace(minute=0, second=0, microsecond=0)
    active, last = defaultdict(dict), {}
    for station, rows in by_station.items():
        for ts, _, _, celsius in rows:
            active[start(ts)][station] = model.is_hot(celsius)
    expected, now = [], min(active)
    while now <= max(active):
        last |= active.get(now, {})
        expected.append((now, len(active.get(now, {})), len(last), sum(last.values())))
        now += hour
    got = jobs.hot_stations_hourly(spark, tables_dir).orderBy("hour").collect()
    assert [(r.hour, r.reporting, r.known, r.hot) for r in got] == expected


def test_silent_hours_repeat_the_state(spark):
    at = dt.datetime(2026, 3, 1, 22, 30)
    rows = [("a", at, 0, 0, 31.0), ("b", at + dt.timedelta(hours=3), 0, 1, math.nan)]
    got = climate.hot_stations(spark.createDataFrame(rows, SCHEMA)).orderBy("hour").collect()
    assert [(r.reporting, r.known, r.hot) for r in got] == [(1, 1, 1), (0, 1, 1), (0, 1, 1), (1, 2, 1)]


def test_level_shifts(spark, tables_dir, by_station):
    days = defaultdict(lambda: defaultdict(list))
    for station, rows in by_station.items():
        for ts, _, _, celsius in rows:
            days[station][ts.date()].append(celsius)
    for r in spark.read.parquet(f"{tables_dir}/weather_files.parquet").collect():
        v = model.parse_line(r.line_text)
        if isinstance(v, tuple):
            days[v[0]][dt.date.fromisoformat(r.file_path.split("/")[1])].append(v[1])
    got = {r.station: r for r in jobs.station_level_shifts(spark, tables_dir).collect()}
    found = 0
    for station, per_day in days.items():
        finite = {day: kept for day, all_ in sorted(per_day.items()) if (kept := [c for c in all_ if math.isfinite(c)])}
        if len(finite) < 2:
            assert station not in got
            continue
        everything = np.concatenate(list(finite.values()))
        total, best = float(((everything - everything.mean()) ** 2).sum()), {}
        for day in list(finite)[1:]:
            sides = [np.concatenate([v for d, v in finite.items() if (d < day) == early]) for early in (True, False)]
            within = sum(float(((side - side.mean()) ** 2).sum()) for side in sides)
            best[day] = (0.0 if np.ptp(everything) == 0 else 1 - within / total, *sides)
        r = got[station]
        explained, before, after = best[r.shift_day]
        assert r.explained == pytest.approx(explained, abs=1e-7)
        assert explained >= max(v[0] for v in best.values()) - 1e-7
        assert (r.readings_before, r.readings_after) == (len(before), len(after))
        assert (r.mean_before, r.mean_after) == pytest.approx((before.mean(), after.mean()))
        found += 1
    assert found == len(got)


def test_the_earliest_of_equal_shifts_wins_and_equal_temperatures_explain_nothing(spark):
    rows = [("flat", d, 0.1) for d in (1, 2, 2, 2, 3)] + [("step", d, t) for d, t in ((1, 0.0), (2, 1.0), (3, 0.0))] \
        + [("one day", 1, 5.0), ("one day", 1, 6.0), ("far", 1, 1.0), ("far", 2, math.inf), ("far", 4, 1.5)]
    frame = spark.createDataFrame([(s, dt.date(2026, 3, d), t) for s, d, t in rows], "station string, day date, temperature double")
    got = {r.station: r for r in climate.level_shifts(frame).collect()}
    assert got.keys() == {"flat", "step", "far"}
    assert got["flat"].explained == 0 and got["step"].shift_day.day == 2 and got["step"].explained == pytest.approx(0.25)
    assert (got["far"].shift_day.day, got["far"].explained) == (4, pytest.approx(1.0))


def least_squares(rows):
    """Levels by station from one dense least-squares problem, with the smallest hour effects."""
    stations = sorted({s for s, _, _ in rows})
    names = np.eye(len(stations))[[stations.index(s) for s, _, _ in rows]]
    hours, t = np.eye(24)[[h for _, h, _ in rows]], np.array([c for _, _, c in rows])
    share = np.linalg.pinv(names)
    effects = np.linalg.pinv(hours - names @ (share @ hours), rcond=1e-9) @ (t - names @ (share @ t))
    return dict(zip(stations, share @ (t - hours @ effects), strict=True))


def test_hour_adjusted_means(spark, tables_dir, by_station):
    kept = {s: [r for r in rows if math.isfinite(r[3])] for s, rows in by_station.items()}
    got = {r.station: r for r in jobs.hour_adjusted_station_means(spark, tables_dir).collect()}
    assert got.keys() == {s for s, rows in kept.items() if rows}
    residuals, sizes = np.zeros((len(got), 24)), np.zeros((len(got), 24))
    for i, (station, r) in enumerate(got.items()):
        assert r.readings == len(kept[station])
        assert r.plain_mean == pytest.approx(np.mean([c for *_, c in kept[station]]), abs=1e-6)
        for ts, _, _, celsius in kept[station]:
            residuals[i, ts.hour] += celsius - r.adjusted_mean
            sizes[i, ts.hour] += 1
    # At the least sum of squares, what levels leave over is the same effect in the mean of every hour and station.
    effects = residuals.sum(axis=0) / sizes.sum(axis=0)
    assert np.abs((residuals - sizes * effects).sum(axis=1)).max() < 1e-5 * sizes.sum(axis=1).max()
    assert abs(effects.sum()) < 1e-6


@pytest.mark.parametrize("seed", range(3))
def test_hour_effects_are_the_smallest_where_hours_are_not_compared(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(f"s{i}", int(h), float(rng.normal(20, 5))) for i in range(8) for h in rng.choice(6, 4) + 6 * (i % 3)]
    rows += [("alone", 23, 7.0)]
    frame = spark.createDataFrame([(s, dt.datetime(2026, 3, 1, h), 0, 0, c) for s, h, c in rows], SCHEMA)
    got = {r.station: r.adjusted_mean for r in climate.hour_adjusted_means(frame).collect()}
    assert got == pytest.approx(least_squares(rows), abs=1e-9)
