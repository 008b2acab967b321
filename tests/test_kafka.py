"""The projections between Kafka's own columns and topic tables. All records are made up for the tests."""

from datetime import datetime

import pytest

from thermoflow.plans import readings
from thermoflow.schemas import TOPIC_TABLE
from thermoflow.sources.topics import decode_records, kafka_as_topic_table

# The columns that Spark's Kafka source gives.
KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@pytest.fixture()
def records(spark):
    time = datetime(2026, 3, 2, 12, 0, 0, 123000)
    rows = [(b"dev-1", "nörd,31.5,60".encode(), "weather-data", 3, 2**40, time, 0),
            (None, b"bad\xff,1,2", "weather-data", 0, 7, time, 0), (b"", None, "weather-data", 0, 9, None, 1)]
    return rows, spark.createDataFrame([tuple(bytearray(v) if isinstance(v, bytes) else v for v in r) for r in rows], KAFKA)


def test_kafka_records_become_topic_rows(records):
    rows, frame = records
    table = kafka_as_topic_table(frame)
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in TOPIC_TABLE]
    assert [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in table.collect()] == rows
    decoded = {r.msg_offset: (r.key, r.value, r.partition_id) for r in decode_records(table).collect()}
    assert decoded == {2**40: ("dev-1", "nörd,31.5,60", 3), 7: (None, "bad\ufffd,1,2", 0), 9: ("", None, 0)}


def test_the_strict_report_names_the_malformed_record(spark, sf001):
    with pytest.raises(Exception, match=r"malformed record \(\w+\): .*partition_id=\d+ .*msg_offset=\d+"):
        readings.hot_station_report(spark, sf001).collect()
