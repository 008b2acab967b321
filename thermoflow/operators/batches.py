"""Lines that hold several readings of one station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import parse_number
from thermoflow.functions.rows import select_where


def batched_readings(lines: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """The second and later readings of every batch, as ``keep..., item, station, temperature, humidity, value``.

    A batch is a line of two or more well-formed readings, ``station,celsius,humidity``
    each, of the same station; a single malformed or foreign reading makes it an
    ordinary line with extra fields.  ``item`` is the reading's place, and
    ``value`` its own three fields as they were sent.
    """
    fields = F.split(F.rtrim(F.col(line), F.lit(",")), ",")
    count = F.size("_fields")
    split = select_where(lines.select(*keep, fields.alias("_fields")), (count >= 6) & (count % 3 == 0), [*keep, "_fields"])

    def reading(first: Column) -> Column:
        station, celsius, humidity = (F.get("_fields", first + i) for i in range(3))
        return F.struct(station.alias("station"), parse_number(celsius).alias("temperature"),
                        parse_number(humidity).alias("humidity"), F.concat_ws(",", station, celsius, humidity).alias("value"))

    one_station = F.forall(F.sequence(F.lit(3), count - 3, F.lit(3)),
                           lambda first: F.get("_fields", first) == F.get("_fields", F.lit(0)))
    sent = select_where(split, one_station, [*keep, "_fields"]).select(
        *keep, F.transform(F.sequence(F.lit(0), count - 3, F.lit(3)), reading).alias("_sent"))
    whole = F.forall("_sent", lambda r: r["temperature"].isNotNull() & r["humidity"].isNotNull())
    items = select_where(sent, whole, [*keep, "_sent"]).select(*keep, F.posexplode("_sent").alias("_at", "_reading"))
    return items.where("_at > 0").select(*keep, (F.col("_at") + 1).alias("item"), "_reading.*")
