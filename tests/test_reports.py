"""Reports over one or several sources against plain-Python versions of them."""

import math
from collections import Counter, defaultdict

import pytest

from tests import model
from thermoflow.operators.feeds import in_time_order
from thermoflow.plans import audits as A
from thermoflow.plans import readings as P
from thermoflow.plans import sources as S


def close(a, b):
    return a == b or (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9)


def mean(values):
    return sum(values) / len(values)


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    """Every record of the line topic with its reading, or the reason it has none."""
    rows = spark.read.parquet(f"{sf001}/weather_data.parquet").toPandas().itertuples()
    return [(r, model.parse_line(model.decode(r.msg_value))) for r in rows]


@pytest.fixture(scope="module")
def readings(parsed):
    return [(r.msg_ts, *v) for r, v in parsed if isinstance(v, tuple)]


@pytest.fixture(scope="module")
def archive(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/weather_files.parquet").collect()
    return [(r, model.parse_line(r.line_text)) for r in rows]


def same_report(report, totals):
    model.same_sentences({r.key: r.value for r in report.collect()}, {s: (t / n, h / n) for s, (n, t, h) in totals.items()})


def test_reports_leave_their_quarantine_beside_them(spark, sf001, parsed):
    wanted = Counter((r.partition_id, r.msg_offset, bytes(r.msg_value or b""), v) for r, v in parsed if isinstance(v, str))
    hot, malformed = P.hot_and_quarantined(spark, sf001)
    assert malformed.columns == P.quarantined_records(spark, sf001).columns
    assert Counter((r.partition_id, r.msg_offset, bytes(r.msg_value or b""), r.reason) for r in malformed.collect()) == wanted
    assert hot.count() == sum(isinstance(v, tuple) and model.is_hot(v[1]) for _, v in parsed)
    totals = model.totals(v for _, v in parsed if isinstance(v, tuple))
    same_report(P.hot_station_report_lenient(spark, sf001), totals)
    same_report(P.hot_station_report_exact(spark, sf001), totals)


def test_backfill_adds_archive_and_topic(spark, sf001, readings, archive):
    totals = model.totals([v[1:] for v in readings] + [v for _, v in archive if isinstance(v, tuple)])
    same_report(S.archive_backfill_report(spark, sf001), totals)


def test_stored_state_is_carried_on(spark, sf001, readings, archive):
    state = {r.station: (r["count"], r.temperatures, r.humidities) for r in S.latest_station_state(spark, sf001).collect()}

    def added(new):
        none = (0, 0.0, 0.0)
        return {s: [a + b for a, b in zip(state.get(s, none), new.get(s, none))] for s in state.keys() | new.keys()}

    resumed = {r.station: r for r in S.station_totals_resume_from_changelog(spark, sf001).collect()}
    wanted = added(model.totals(v[1:] for v in readings))
    assert resumed.keys() == wanted.keys()
    for s, (n, t, h) in wanted.items():
        assert resumed[s]["count"] == n and close(resumed[s].temperatures, t) and close(resumed[s].humidities, h), s

    json_rows = [(r.station, r.temperature, r.humidity) for r in S.import_readings_json(spark, sf001).collect()]
    everything = added(model.totals([v[1:] for v in readings] + [v for _, v in archive if isinstance(v, tuple)] + json_rows))
    same_report(S.all_sources_station_report(spark, sf001), {s: v for s, v in everything.items() if v[0] >= 1})


def test_replayed_archive_lines(spark, sf001, archive):
    found = {(r.file_path, r.line_no): r for r in S.replay_archive_as_records(spark, sf001).collect()}
    wanted = {(r.file_path, r.line_no): v for r, v in archive if isinstance(v, tuple)}
    assert found.keys() == wanted.keys()
    for place, (station, t, h) in wanted.items():
        assert (found[place].key, found[place].value) == (station, f"{station},{model.fixed2(t)},{model.fixed2(h)}")


def test_errors_and_implausible_readings(spark, sf001, parsed, readings):
    reasons = Counter(v for _, v in parsed if isinstance(v, str))
    assert {r.reason: (r.records, r.share) for r in A.parse_error_summary(spark, sf001).collect()} == {
        k: (n, n / len(parsed)) for k, n in reasons.items()}

    def problem(t, h):
        for name, x, low, high in (("temperature", t, -90, 60), ("humidity", h, 0, 100)):
            kind = "nan" if math.isnan(x) else "infinite" if math.isinf(x) else None if low <= x <= high else "range"
            if kind:
                return f"{name}_{kind}"

    wanted = Counter((s, p) for _, s, t, h in readings if (p := problem(t, h)))
    assert Counter((r.station, r.problem) for r in A.out_of_range_readings(spark, sf001).collect()) == wanted


def test_station_shares_and_means(spark, sf001, readings):
    per = defaultdict(list)
    for _, station, t, h in readings:
        per[station].append((t, h))
    hot = {s: sum(model.is_hot(t) for t, _ in v) for s, v in per.items()}
    assert {r.station: (r.readings, r.hot_readings, r.hot_share) for r in A.hot_share_by_station(spark, sf001).collect()} == {
        s: (len(v), hot[s], hot[s] / len(v)) for s, v in per.items()}
    assert {r.station: (r.readings, r.share) for r in A.station_record_share(spark, sf001).collect()} == {
        s: (len(v), len(v) / len(readings)) for s, v in per.items() if len(v) / len(readings) >= 0.01}
    means = {r.station: r for r in P.station_means_all_readings(spark, sf001).collect()}
    assert means.keys() == per.keys()
    for s, v in per.items():
        assert means[s].readings == len(v)
        assert close(means[s].mean_celsius, mean([t for t, _ in v])) and close(means[s].mean_humidity, mean([h for _, h in v]))
    ranked = sorted((-t / n, -n, s) for s, (n, t, _) in model.totals(v[1:] for v in readings).items() if math.isfinite(t))
    top = A.hottest_stations_top10(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(close(r.mean_temperature, -t) and r["count"] == -n for r, (t, n, _) in zip(top, ranked))


def test_hours_and_days(spark, sf001, readings):
    hours, days, names = defaultdict(list), defaultdict(lambda: [0, 0]), defaultdict(set)
    for ts, station, t, h in readings:
        day = ts.date()
        names[day].add(station)
        days[day, station][0] += 1
        days[day, station][1] += model.is_hot(t)
        if model.is_hot(t):
            hours[station, ts.floor("h").to_pydatetime()].append((model.fahrenheit(t), h))
    found = {(r.station, r.window_start): r for r in A.hourly_station_means(spark, sf001).collect()}
    assert found.keys() == hours.keys()
    for k, v in hours.items():
        assert found[k].hot_readings == len(v)
        assert close(found[k].mean_temperature, mean([t for t, _ in v])) and close(found[k].mean_humidity, mean([h for _, h in v]))
    assert {(r.day, r.station): [r.readings, r.hot_readings] for r in A.daily_hot_counts(spark, sf001).collect()} == days
    estimates = {r.day: r.stations for r in A.approx_distinct_stations_daily(spark, sf001).collect()}
    assert estimates.keys() == names.keys()
    assert all(abs(estimates[d] - len(s)) <= 0.1 * len(s) for d, s in names.items())


def test_every_station_is_in_its_nearest_cluster(spark, sf001):
    rows = A.station_climate_clusters(spark, sf001).toPandas()
    points = rows[["mean_celsius", "mean_humidity"]]
    points = (points - points.mean()) / points.std()
    centres = points.groupby(rows["cluster"]).mean()
    away = {c: ((points - centres.loc[c]) ** 2).sum(axis=1) for c in centres.index}
    own = [away[c][i] for i, c in enumerate(rows["cluster"])]
    assert rows["station"].is_unique and len(centres) == 4
    assert all(own[i] <= min(a[i] for a in away.values()) + 1e-3 for i in range(len(rows)))


def test_numbers_run_on_over_days(spark):
    # Made-up records: several in one second, silent days between, equal times told apart by offset.
    seconds = [0, 0, 0, 5, 86_399, 86_400, 86_400, 400_000, 400_001, 9_000_000]
    rows = [(s, "t", 0, i) for i, s in enumerate(seconds)]
    records = spark.createDataFrame(rows[::-1], "s long, topic string, partition_id int, msg_offset long")
    numbered = in_time_order(records.selectExpr("timestamp_seconds(s) AS msg_ts", "topic", "partition_id", "msg_offset"))
    assert {r.msg_offset: r.new_offset for r in numbered.collect()} == {i: i for i in range(len(rows))}
