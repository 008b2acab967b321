"""Text and JSON exchange forms of readings and totals.

* Reading lines ``station,95.00,60.00`` that the line parser ingests again.
* The reading JSON feed ``{"station":S,"temperature":T,"humidity":H}``.
* The stored totals form ``{"count":N,"temperatures":T,"humidities":H}``.

Numbers in JSON use the shortest round-trip decimal text of the double, with
``.0`` on whole values and ``E`` exponents from 1.0E7 up; NaN and the
infinities are quoted strings.  Spark's ``to_json`` writes exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions import json_fields as J
from thermoflow.functions.rows import select_where
from thermoflow.functions.text import decode_utf8, reading_line

READING_FIELDS = ("station", "temperature", "humidity")
TOTALS_FIELDS = ("count", "temperatures", "humidities")
JSON_REASONS = ("null_value", "not_object", "unknown_field", "no_station", "bad_number")


def export_reading_lines(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed text lines: key = station, value = ``station,C,H`` with two decimals."""
    keep = keep or []
    return readings.select(*keep, F.col("station").alias("key"),
                           reading_line(F.col("station"), F.col("temperature"), F.col("humidity")).alias("value"))


def reading_json(station: Column, temperature: Column, humidity: Column) -> Column:
    return F.to_json(F.struct(station.alias("station"), temperature.alias("temperature"),
                              humidity.alias("humidity")))


def export_readings_json(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Station-keyed JSON feed of readings."""
    keep = keep or []
    return readings.select(*keep, F.col("station").alias("key"),
                           reading_json(F.col("station"), F.col("temperature"), F.col("humidity")).alias("value"))


def totals_json(count: Column, temperatures: Column, humidities: Column) -> Column:
    return F.to_json(F.struct(count.alias("count"), temperatures.alias("temperatures"),
                              humidities.alias("humidities")))


def export_totals_json(totals: DataFrame) -> DataFrame:
    """Keyed snapshot of totals; the station is only in the key."""
    return totals.select(F.col("station").alias("key"),
                         totals_json(F.col("count"), F.col("temperatures"), F.col("humidities")).alias("value"))


def classify_reading_json(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``station, temperature, humidity, measured, reason`` parsed from a JSON reading payload.

    Valid payloads are one JSON object with only the fields station,
    temperature and humidity (the last of a repeated field wins), a string
    station, and numbers that are JSON numbers, numeric strings or absent/null
    (0.0); ``measured`` tells whether there was a temperature.  ``reason`` names
    the first failing check, in the order of ``JSON_REASONS``.
    """
    staged = J.with_object_fields(df, decode_utf8(F.col(value)), READING_FIELDS, READING_FIELDS)
    v = F.col("_v")
    values = staged.select(
        "*",
        F.when(F.col("_k_station") == "STRING", F.try_variant_get(v, "$.station", "string")).alias("_station"),
        J.number_field(v, "temperature", F.col("_k_temperature")).alias("_temperature"),
        J.number_field(v, "humidity", F.col("_k_humidity")).alias("_humidity"))
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_object"))
              .when(F.col("_unknown"), F.lit("unknown_field"))
              .when(F.col("_station").isNull(), F.lit("no_station"))
              .when(F.col("_temperature").isNull() | F.col("_humidity").isNull(), F.lit("bad_number")))
    return values.withColumn("reason", reason).select(
        *df.columns, F.col("_station").alias("station"), F.col("_temperature").alias("temperature"),
        F.col("_humidity").alias("humidity"), F.coalesce(F.col("_k_temperature") != "VOID", F.lit(False)).alias("measured"),
        "reason")


def import_readings_json(df: DataFrame, value: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Typed readings (Celsius) from valid JSON payloads; malformed ones are left out."""
    keep = keep if keep is not None else [c for c in df.columns if c != value]
    return select_where(classify_reading_json(df, value), F.col("reason").isNull(),
                        [*keep, "station", "temperature", "humidity"])


def json_quarantine(df: DataFrame, value: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Malformed JSON payloads with the first failing check as ``reason``."""
    keep = keep if keep is not None else list(df.columns)
    return select_where(classify_reading_json(df, value), F.col("reason").isNotNull(), [*keep, "reason"])


def classify_totals_json(df: DataFrame, key: str = "msg_key", value: str = "msg_value") -> DataFrame:
    """Add ``station, count, temperatures, humidities, reason`` from a stored totals record.

    Valid: a non-null key and one JSON object with only count, temperatures
    and humidities; absent or null fields are 0; numbers may be JSON numbers
    or numeric strings (``"NaN"``); count is a whole number of at least 1.
    """
    staged = J.with_object_fields(df, decode_utf8(F.col(value)), TOTALS_FIELDS, TOTALS_FIELDS)
    v = F.col("_v")
    values = staged.select("*", *[J.number_field(v, n, F.col(f"_k_{n}")).alias(f"_{n}") for n in TOTALS_FIELDS])
    count_d = F.col("_count")
    whole = count_d.isNotNull() & ~F.isnan(count_d) & (F.abs(count_d) < F.lit(9.2e18)) & (count_d == F.floor(count_d))
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col(value).isNull(), F.lit("null_value"))
              .when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_object"))
              .when(F.col("_unknown"), F.lit("unknown_field"))
              .when(F.col("_temperatures").isNull() | F.col("_humidities").isNull() | ~whole, F.lit("bad_number"))
              .when(count_d < 1, F.lit("count_below_one")))
    ok = F.col("reason").isNull()
    # Whole JSON numbers keep all their digits; a double would lose those above 2^53.
    exact = F.when(F.col("_k_count").isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$.count", "long"))
    return values.withColumn("reason", reason).select(
        *df.columns, decode_utf8(F.col(key)).alias("station"),
        F.when(ok, F.coalesce(exact, count_d.cast("long"))).alias("count"),
        F.col("_temperatures").alias("temperatures"), F.col("_humidities").alias("humidities"), "reason")


def import_totals_json(df: DataFrame, key: str = "msg_key", value: str = "msg_value",
                       keep: list[str] | None = None) -> DataFrame:
    """Typed totals from valid stored-state records; malformed ones are left out."""
    keep = keep if keep is not None else [c for c in df.columns if c not in (key, value)]
    return select_where(classify_totals_json(df, key, value), F.col("reason").isNull(),
                        [*keep, "station", "count", "temperatures", "humidities"])
