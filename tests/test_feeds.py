"""Jobs over several sources against plain-Python versions of the same rules."""

import datetime as dt
import math
from bisect import bisect_right
from collections import defaultdict

import pytest

from tests import model
from thermoflow.operators import timeseries
from thermoflow.operators.identity import station_identities
from thermoflow.plans import audits, feeds, readings
from thermoflow.session import new_work_dir
from thermoflow.sources.days import DayStore

HOUR = dt.timedelta(hours=1)


def same(a, b):
    if a is None or b is None or math.isnan(a) or math.isnan(b):
        return a is b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def lines(spark, sf001):
    """(time, partition, offset, station, celsius, humidity) of every well-formed line record."""
    rows = spark.read.parquet(f"{sf001}/weather_data.parquet").collect()
    parsed = [(r, model.parse_line(model.decode(r.msg_value))) for r in rows]
    return sorted((r.msg_ts, r.partition_id, r.msg_offset, *v) for r, v in parsed if isinstance(v, tuple))


@pytest.fixture(scope="module")
def payloads(spark, sf001):
    """(record, reading or reason) of every JSON record."""
    rows = spark.read.parquet(f"{sf001}/weather_json.parquet").collect()
    return [(r, model.parse_reading_json(r.msg_value)) for r in rows]


def test_hot_spells(spark, sf001, lines):
    runs, open_run = {}, {}
    for ts, part, offset, station, t, _ in lines:
        if not model.is_hot(t):
            open_run.pop(station, None)
            continue
        run = open_run.setdefault(station, (part, offset))
        start, _, n, peak = runs.get(run, (ts, ts, 0, -math.inf))
        runs[run] = (start, ts, n + 1, max(peak, model.fahrenheit(t)))
    got = {(r.partition_id, r.msg_offset): (r.spell_start, r.spell_end, r.readings, r.peak_temperature)
           for r in audits.station_hot_spells(spark, sf001).collect()}
    assert got == runs


def test_silent_hours_lie_between_their_neighbours(spark):
    start = dt.datetime(2026, 3, 2, 10)
    hourly = spark.createDataFrame([("a", start, 2, 10.0), ("a", start + 4 * HOUR, 1, 30.0), ("b", start, 1, 5.0),
                                    ("c", start, 1, 0.1), ("c", start + 3 * HOUR, 1, 0.1)],
                                   "station string, hour timestamp, readings long, mean_celsius double")
    got = timeseries.gapless_hours(hourly).orderBy("station", "hour").collect()
    assert [(r.station, (r.hour - start) // HOUR, r.readings, r.mean_celsius, r.filled) for r in got] == [
        ("a", 0, 2, 10.0, False), ("a", 1, 0, 15.0, True), ("a", 2, 0, 20.0, True), ("a", 3, 0, 25.0, True),
        ("a", 4, 1, 30.0, False), ("b", 0, 1, 5.0, False),
        ("c", 0, 1, 0.1, False), ("c", 1, 0, 0.1, True), ("c", 2, 0, 0.1, True), ("c", 3, 1, 0.1, False)]


def test_feed_agreement(spark, sf001, lines, payloads):
    by_station = defaultdict(list)
    for ts, part, offset, station, t, _ in lines:
        if math.isfinite(t):
            by_station[station].append((ts, part, offset, t))
    pairs = defaultdict(list)
    for r, v in payloads:
        if isinstance(v, tuple) and math.isfinite(v[1]) and b"temperature" in r.msg_value \
                and b'"temperature":null' not in r.msg_value.replace(b" ", b""):
            known = by_station[v[0]]
            i = bisect_right(known, r.msg_ts, key=lambda x: x[0])
            near = i and known[i - 1][0] >= r.msg_ts - HOUR
            pairs[v[0]].append((v[1], known[i - 1][3] if near else None))
    got = {r.station: r for r in feeds.feed_agreement_report(spark, sf001).collect()}
    assert got.keys() == pairs.keys()
    for station, both in pairs.items():
        hits, r = [p for p in both if p[1] is not None], got[station]
        assert (r.json_readings, r.matched) == (len(both), len(hits))
        means = [sum(f(a, b) for a, b in hits) / len(hits) if hits else None
                 for f in (lambda a, b: a, lambda a, b: b, lambda a, b: abs(a - b))]
        assert all(map(same, (r.mean_json, r.mean_line, r.mean_gap), means)), station


def test_merged_topic_is_ordered_and_parses_back(spark, sf001, lines, payloads):
    expected = [((ts, "weather-data", part, offset), reading) for ts, part, offset, *reading in lines]
    expected += [((r.msg_ts, r.topic, r.partition_id, r.msg_offset), list(v)) for r, v in payloads
                 if isinstance(v, tuple) and "," not in v[0]]
    expected.sort(key=lambda x: x[0])
    got = feeds.merged_reading_topic(spark, sf001).orderBy("new_offset").collect()
    assert [r.new_offset for r in got] == list(range(len(expected)))
    for r, (place, (station, *numbers)) in zip(got, expected, strict=True):
        back = model.parse_line(r.value)
        assert (r.msg_ts, r.topic, r.partition_id, r.msg_offset) == place and back[0] == station
        assert all(a == b or (math.isnan(a) and math.isnan(b)) for a, b in zip(back[1:], numbers, strict=True))


def test_loading_a_day_again_replaces_that_day_alone(spark):
    schema = ("source string, origin string, position long, day date, station string, temperature double, "
              "humidity double, reason string")
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

    def rows(*given):
        return spark.createDataFrame([("t", "0", p, day, name, 1.0, 2.0, None if name else "null_value")
                                      for p, day, name in given], schema)

    root = new_work_dir(spark, "days-test")
    DayStore(spark, root).load(rows((1, first, "a"), (2, second, "b"), (3, None, "c"), (4, second, None)))
    DayStore(spark, root).load(rows((1, first, "changed"), (5, second, "new"), (3, None, "changed")), [second])
    store = DayStore(spark, root)
    assert sorted((r.position, r.station) for r in store.readings().collect()) == [(1, "a"), (3, "c"), (5, "new")]
    assert store.quarantine().count() == 0
    store.load(rows(), [first])
    store.load(rows((6, None, "d")), [None])
    assert sorted((r.position, r.station) for r in store.readings().collect()) == [(5, "new"), (6, "d")]


def test_the_readings_store_holds_every_row_once(spark, sf001, lines, payloads):
    root = new_work_dir(spark, "store-test")
    got = feeds.readings_store_load(spark, sf001, root)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts["weather_data"] == len(lines)
    assert counts["weather_json"] == sum(isinstance(v, tuple) for _, v in payloads)
    reasons = [v for _, v in payloads if isinstance(v, str)]
    stored = DayStore(spark, root).quarantine().where("source = 'weather_json'").collect()
    assert sorted(r.reason for r in stored) == sorted(reasons)
    assert got.select("source", "origin", "position").distinct().count() == got.count()


def test_state_and_archive_per_day(spark, sf001):
    archive = defaultdict(lambda: [0, 0.0])
    for r in spark.read.parquet(f"{sf001}/weather_files.parquet").collect():
        v = model.parse_line(r.line_text)
        if isinstance(v, tuple) and model.is_hot(v[1]):
            slot = archive[v[0], dt.date.fromisoformat(r.file_path.split("/")[1])]
            slot[0] += 1
            slot[1] += model.fahrenheit(v[1])
    rows = feeds.state_archive_reconciliation(spark, sf001).collect()
    assert {(r.station, r.day): r.archive_count for r in rows if r.archive_count} == {k: v[0] for k, v in archive.items()}
    assert all(same(r.archive_temperatures, archive.get((r.station, r.day), (0, 0.0))[1]) for r in rows)
    assert all(r.difference == r.state_count - r.archive_count for r in rows)
    gained = defaultdict(int)
    for r in rows:
        gained[r.station] += r.state_count
    from thermoflow.plans.sources import latest_station_state
    assert {s: n for s, n in gained.items() if n} == {r.station: r["count"] for r in latest_station_state(spark, sf001).collect()}


def test_identities_chain_through_keys_and_spellings(spark):
    # Made-up names: a-A by spelling, A-b by key, b-c by another key; blank names and empty keys link nothing.
    sent = [("a", b"1")] * 2 + [("A", b"2"), ("b", b"2"), ("b", b"3"), ("b", None), ("c", b"3"), ("", b"3"), (" ", b"3"),
                                ("d", b""), ("e", b""), ("f", None), ("g", None), ("G", b"9")]
    got = station_identities(spark.createDataFrame(sent, "station string, msg_key binary")).collect()
    assert {r.station: (r.identity, r.readings) for r in got} == {
        "a": ("b", 2), "A": ("b", 1), "b": ("b", 3), "c": ("b", 1), "": ("", 1), " ": (" ", 1), "d": ("d", 1),
        "e": ("e", 1), "f": ("f", 1), "g": ("G", 1), "G": ("G", 1)}
