"""Line grammar, hot filter, conversion and the station report."""

import math

import pytest

from tests import model
from thermoflow.functions.lines import not_plain
from thermoflow.operators import readings as R
from thermoflow.operators import totals as TT
from thermoflow.plans import readings as P

LINES = [
    ("a,31,50,extra", ("a", 31.0, 50.0)),
    ("a,31,5,60", ("a", 31.0, 5.0)),
    (",31,50", ("", 31.0, 50.0)),
    ("a , 31.5 , 50", ("a ", 31.5, 50.0)),
    ("a,1e2,+31", ("a", 100.0, 31.0)),
    ("a,31.5d,0x1p5", ("a", 31.5, 32.0)),
    ("a,31,250", ("a", 31.0, 250.0)),
    ("a,NaN,Infinity", ("a", float("nan"), float("inf"))),
    ("a,-Infinity,1.5F", ("a", float("-inf"), 1.5)),
    ("a,31,50\r", ("a", 31.0, 50.0)),
    ("\ufeffa,31,50", ("\ufeffa", 31.0, 50.0)),
    ("a,inf,50", "bad_temperature"),
    ("a,nan,50", "bad_temperature"),
    ("a,1_0,50", "bad_temperature"),
    ("a,\uff13\uff11,50", "bad_temperature"),
    ("a,31", "too_few_fields"),
    ("a,31,", "too_few_fields"),
    ("a,31,,,", "too_few_fields"),
    ("a,,50", "bad_temperature"),
    ("", "too_few_fields"),
    (",,,", "too_few_fields"),
    (None, "null_value"),
    ("station,temperature,humidity", "bad_temperature"),
    ('"a,b",31,50', "bad_temperature"),
    ("b,10,oops", "bad_humidity"),
    ("a,.5,1.", ("a", 0.5, 1.0)),
    ("a,.,1", "bad_temperature"),
]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")


def test_line_grammar_matches_model(spark):
    rows = R.classify_lines(lines_df(spark, [v for v, _ in LINES])).orderBy("seq").collect()
    for (line, expected), row in zip(LINES, rows):
        assert model.parse_line(line) == expected or (
            isinstance(expected, tuple) and all(same(a, b) for a, b in zip(model.parse_line(line), expected)))
        if isinstance(expected, str):
            assert row.reason == expected, line
        else:
            assert row.reason is None, line
            got = (row.station, row.temperature, row.humidity)
            assert all(same(a, b) for a, b in zip(got, expected)), (line, got)


@pytest.mark.parametrize("lines,expected", [
    (["a,30,50"], []),
    (["a,NaN,50"], []),
    (["a,20,50"], []),
    (["a,30.001,50"], ["station: a, MT: 86.00 Fah, MH: 50.00 %"]),
    (["a,Infinity,50"], ["station: a, MT: Infinity Fah, MH: 50.00 %"]),
    (["a,35,NaN", "a,35,50"], ["station: a, MT: 95.00 Fah, MH: NaN %"]),
    (["a,35,1.005"], ["station: a, MT: 95.00 Fah, MH: 1.01 %"]),
    (["a,35,10", "a,35,10", "a,50,40"], ["station: a, MT: 104.00 Fah, MH: 20.00 %"]),
    (["a,35,10", "A,40,20"], ["station: A, MT: 104.00 Fah, MH: 20.00 %", "station: a, MT: 95.00 Fah, MH: 10.00 %"]),
    ([], []),
])
def test_filter_and_format_cases(spark, lines, expected):
    df = lines_df(spark, lines) if lines else spark.createDataFrame([], "seq long, value string")
    hot = R.hot_fahrenheit(R.parse_readings(df, "value", keep=[], on_error="fail"))
    out = TT.summaries_from_totals(TT.station_totals(hot)).orderBy("key").collect()
    assert [r.value for r in out] == expected


GOLDEN = ["north,35,60", "north,25,90", "south,30,40", "north,40,50", "east,32.5,70.25",
          "east,37.5,30", "south,45,20", "west,-5,80"]


def test_golden_report_and_exact(spark):
    df = lines_df(spark, GOLDEN)
    for exact in (False, True):
        hot = R.hot_fahrenheit(R.parse_readings(df, "value", keep=[], on_error="fail"))
        out = {r.key: r.value for r in TT.summaries_from_totals(TT.station_totals(hot, exact=exact)).collect()}
        assert out == {
            "east": "station: east, MT: 95.00 Fah, MH: 50.13 %",
            "north": "station: north, MT: 99.50 Fah, MH: 55.00 %",
            "south": "station: south, MT: 113.00 Fah, MH: 20.00 %",
        }


def test_cold_malformed_line_fails_whole_job(spark):
    df = lines_df(spark, ["a,35,50", "b,10,oops"])
    hot = R.hot_fahrenheit(R.parse_readings(df, "value", keep=[], on_error="fail"))
    with pytest.raises(Exception, match="malformed record"):
        TT.station_totals(hot).collect()
    with pytest.raises(Exception, match="malformed record"):
        R.parse_readings(df, "value", keep=[], on_error="fail").count()


def test_exact_sums_handle_non_finite(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", float("inf"), float("nan")), ("b", float("inf"), 2.0),
                                ("b", float("-inf"), 3.0), ("c", 0.1, 0.2), ("c", 0.2, 0.1)],
                               "station string, temperature double, humidity double")
    out = {r.station: r for r in TT.station_totals(df, exact=True).collect()}
    assert out["a"].temperatures == float("inf") and math.isnan(out["a"].humidities)
    assert math.isnan(out["b"].temperatures) and out["b"].humidities == 5.0
    assert out["c"].temperatures == 0.3 and out["c"].humidities == 0.3


def _model_records(spark, tables_dir):
    rows = (spark.read.parquet(f"{tables_dir}/weather_data.parquet")
            .select("partition_id", "msg_offset", "msg_value").collect())
    return [(r.partition_id, r.msg_offset, model.parse_line(model.decode(r.msg_value))) for r in rows]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_and_report_match_model(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    recs = _model_records(spark, tables_dir)
    good = {(p, o): v for p, o, v in recs if isinstance(v, tuple)}
    bad = {(p, o): v for p, o, v in recs if isinstance(v, str)}
    parsed = {(r.partition_id, r.msg_offset): (r.station, r.temperature, r.humidity)
              for r in P.parse_weather_lines(spark, tables_dir).collect()}
    assert parsed.keys() == good.keys()
    for k, v in good.items():
        assert all(same(a, b) for a, b in zip(parsed[k], v)), (k, parsed[k], v)
    quarantined = {(r.partition_id, r.msg_offset): r.reason
                   for r in P.malformed_record_quarantine(spark, tables_dir).collect()}
    assert quarantined == bad
    expected = model.totals(good.values())
    report = {r.key: r.value for r in P.hot_station_report_lenient(spark, tables_dir).collect()}
    assert report.keys() == expected.keys()
    for station, (n, ts, hs) in expected.items():
        if report[station] != model.sentence(station, ts / n, hs / n):
            assert model.near_boundary(ts / n) or model.near_boundary(hs / n), station
    with pytest.raises(Exception, match="malformed record"):
        P.hot_station_report(spark, tables_dir).collect()


def test_plain_lines_need_no_parse_and_malformed_ones_always_get_it(spark):
    odd = ["a,31,50\u2028", "a,31,50\n", "a,31 ,50", "a,1.,2", "a,3 1,50", "a,31,50,"]
    plain = ["a,31,50", "a b,-3.25,0.5", ",0,0", "two\nlines,1,2"]
    lines = spark.createDataFrame([(x,) for x in [*(line for line, _ in LINES), *odd, *plain]], "value string")
    doubtful = {r.value for r in lines.where(not_plain(lines.value)).collect()}
    assert {line for line, expected in LINES if isinstance(expected, str)} | set(odd) <= doubtful
    assert not doubtful & set(plain)
    assert {r.value: r.reason for r in R.quarantine(lines, "value").collect()} == {
        r.value: r.reason for r in R.classify_lines(lines).where("reason is not null").collect()}
