"""Guarantees that hold for any input, not only for clean or small tables.

All records are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from thermoflow.functions import json_fields as J
from thermoflow.functions import lines as L
from thermoflow.operators import changelog, codecs, models, totals
from thermoflow.plans import incremental
from thermoflow.schemas import TOPIC_TABLE
from thermoflow.session import new_work_dir
from thermoflow.sources.topics import decode_records

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def records(spark, lines):
    """Topic records from (partition, offset, line, create time)."""
    return spark.createDataFrame(
        [(None, bytearray(line, "utf-8"), "weather-data", part, offset, ts, 0) for part, offset, line, ts in lines], TOPIC_TABLE)


def test_exact_sums_do_not_depend_on_order(spark):
    pick = random.Random(1)
    values = [pick.choice((-1, 1)) * 10 ** pick.uniform(0, 300) for _ in range(300)] + [0.25, 1e16, 1e22, 2.0 ** 69, -(2.0 ** 79)]
    sums = set()
    for shuffle in range(3):
        pick.shuffle(values)
        frame = spark.createDataFrame([("a", v, 1.5) for v in values], "station string, temperature double, humidity double")
        row = totals.station_totals(frame.repartition(3 + shuffle), exact=True).first()
        sums.add(row.temperatures)
        assert row.humidities == 1.5 * len(values)
    assert len(sums) == 1 and sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)
    cancel = spark.createDataFrame([("a", v, 0.0) for v in (1e300, 7.5, -1e300)], "station string, temperature double, humidity double")
    assert totals.station_totals(cancel, exact=True).first().temperatures == 7.5


@pytest.mark.parametrize("text, valid", [
    ('{"station":"a"}', True), (' \t{"station":"a"}\r\n', True), ('{}', True), ('{"station":"a"} {"station":"b"}', False),
    ('{"station":"a"}}', False), ('{"station":"a"} x}', False), ('{"station":"a"},{"station":"b"}', False), ('[{"a":1}]', False),
    ('{"a":1}],[{"b":2}', False), ('"{}"', False), ('', False), (None, False)])
def test_a_payload_is_exactly_one_json_object(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "t string").select(J.parse_object(F.col("t")).isNotNull().alias("ok"))
    assert frame.first().ok is valid


def test_large_counts_keep_all_digits(spark):
    frame = spark.createDataFrame([(b"a", b'{"count":9007199254740993,"temperatures":1,"humidities":2}\n')], "msg_key binary, msg_value binary")
    assert codecs.import_totals_json(frame).first()["count"] == 2**53 + 1


def test_latest_humidity_goes_by_offset_not_time(spark):
    rows = [("a", 0, 1, b"x", 1, float("nan"), NOON + dt.timedelta(hours=5)), ("a", 0, 2, b"y", 2, 2.0, NOON)]
    frame = spark.createDataFrame(rows, "station string, partition_id int, msg_offset long, msg_value binary, count long, "
                                        "humidities double, msg_ts timestamp")
    found = changelog.consistency(frame).first()
    assert (found.nan_humidity, found.updates, found.regressions) == (False, 2, 0)


def test_forecast_learns_from_consecutive_hours_only(spark):
    hours = [h for h in range(200) if h % 5]  # every fifth hour is silent: one target in five has three hours before it
    frame = spark.createDataFrame([("a", 20.0 + h % 7, NOON + dt.timedelta(hours=h)) for h in hours],
                                  "station string, temperature double, msg_ts timestamp")
    assert models.forecast_next_hour(frame).first().test_hours == len([h for h in hours if h % 5 == 4 and h >= 199 * 0.8])


def test_a_store_opened_again_goes_on_after_a_failed_run(spark):
    lines = [(p, o, f"s{p},{31 + o},50", NOON) for p in (0, 1) for o in range(4)]
    root = new_work_dir(spark, "store-test")
    first = incremental.TotalsStore(spark, root)
    incremental.run_increment(first, records(spark, [x for x in lines if x[1] < 2]))
    broken = incremental.TotalsStore(spark, root)
    with pytest.raises(Exception, match="made to fail"):
        broken.commit(broken.totals(), broken.positions().withColumn("position", F.raise_error(F.lit("made to fail")).cast("long")))
    for _ in range(2):  # the second run finds nothing new
        incremental.run_increment(incremental.TotalsStore(spark, root), records(spark, lines))
    found = incremental.TotalsStore(spark, root)
    assert found.version == 3 and {r.station: r["count"] for r in found.totals().collect()} == {"s0": 4, "s1": 4}


def test_plain_lines_are_parsed_without_splitting_them(spark, monkeypatch):
    monkeypatch.setattr(L, "line_tokens", lambda line: F.array(F.raise_error(F.concat(F.lit("split "), line)).cast("string")))
    frame = spark.createDataFrame([("north,-4.5,60",), (",31,0.25",)], "value string")
    found = L.with_line_fields(frame, "value").drop("value").collect()
    assert [tuple(r) for r in found] == [("north", -4.5, 60.0, None), ("", 31.0, 0.25, None)]
    with pytest.raises(Exception, match="split north, 1,2"):
        L.with_line_fields(spark.createDataFrame([("north, 1,2",)], "value string"), "value").collect()


def offset_checks(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString().count("msg_offset")


def test_unread_records_are_those_after_the_positions(spark, monkeypatch):
    topic = records(spark, [(p, o, "north,40,50", NOON) for p in range(41) for o in range(4)])
    store = incremental.TotalsStore(spark, new_work_dir(spark, "unread-test"))
    store.commit(store.totals(), spark.createDataFrame([("weather-data", p, 1) for p in range(40)], incremental.POSITIONS_SCHEMA))
    read = []
    monkeypatch.setattr(incremental, "decode_records", lambda fresh: read.append(fresh) or decode_records(fresh))
    incremental.run_increment(store, topic)
    assert offset_checks(read[0]) < 40
    assert {(x.partition_id, x.msg_offset) for x in read[0].collect()} == {
        (p, o) for p in range(41) for o in range(4) if o > 1 or p == 40}
