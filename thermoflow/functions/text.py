"""Text decoding and the fixed formats of the station job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published summary sentence of one station.
SUMMARY_FORMAT = "station: %s, MT: %.2f Fah, MH: %.2f %%"
# The text form of one reading: station, temperature and humidity, two decimals.
READING_LINE_FORMAT = "%s,%.2f,%.2f"


def decode_utf8(col: Column) -> Column:
    """Bytes to text: each invalid UTF-8 sequence becomes one U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def fixed2(col: Column) -> Column:
    """Two decimals, half up from the shortest decimal form; NaN and Infinity spelled out."""
    return F.format_string("%.2f", col)


def summary_sentence(station: Column, mean_temperature: Column, mean_humidity: Column) -> Column:
    """``station: S, MT: 99.50 Fah, MH: 55.00 %`` with a dot as decimal mark."""
    return F.format_string(SUMMARY_FORMAT, station, mean_temperature, mean_humidity)


def reading_line(station: Column, temperature: Column, humidity: Column) -> Column:
    """``station,95.00,60.00``: the line form a reading parser can ingest again."""
    return F.format_string(READING_LINE_FORMAT, station, temperature, humidity)
