"""Typed readings: parse, quarantine, hot filter and unit conversion.

All operators keep any extra columns (coordinates, times) of their input,
so they serve topic records, archive lines and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.lines import not_plain, with_line_fields
from thermoflow.functions.rows import select_where

DEFAULT_THRESHOLD = 30.0
_P = "_p_"


def classify_lines(df: DataFrame, line: Column | str = "value") -> DataFrame:
    """Add ``station, temperature, humidity, reason`` parsed from ``line``.

    Every input row is kept; ``reason`` is null for well-formed lines.
    """
    return with_line_fields(df, line)


def parse_readings(df: DataFrame, line: Column | str = "value", keep: list[str] | None = None,
                   on_error: str = "drop") -> DataFrame:
    """Parse lines into readings ``keep..., station, temperature, humidity``.

    ``on_error="drop"`` leaves malformed lines out (see :func:`quarantine`).
    ``on_error="fail"`` raises on the first malformed line.  Either way the
    rows come out of a generator (``inline``): the optimizer cannot push a
    later temperature filter, or a count, below it, so parsing runs once per
    row and, in fail mode, a cold malformed line fails the job like a hot one.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != line])
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    parsed = with_line_fields(df.select(*keep, (F.col(line) if isinstance(line, str) else line).alias("_line")),
                              "_line", prefix=_P)
    reason = F.col(f"{_P}reason")
    row = F.struct(*[F.col(c).alias(c) for c in keep],
                   F.col(f"{_P}station").alias("station"), F.col(f"{_P}temperature").alias("temperature"),
                   F.col(f"{_P}humidity").alias("humidity"))
    if on_error == "drop":
        return parsed.select(F.inline(F.when(reason.isNull(), F.array(row))))
    where = [F.lit(" "), F.lit(line if isinstance(line, str) else "line")]
    for c in ("topic", "partition_id", "msg_offset", "file_path", "line_no"):
        if c in keep:
            where += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    message = F.concat(F.lit("malformed record ("), reason, F.lit("):"), *where)
    guarded = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.array(row))
    return parsed.select(F.inline(guarded))


def quarantine(df: DataFrame, line: Column | str = "value", keep: list[str] | None = None) -> DataFrame:
    """The malformed lines, with ``reason`` = the first failing check.

    Lines that are plainly well-formed are left out before the rest is parsed.
    """
    keep = list(keep if keep is not None else df.columns)
    doubtful = df.where(not_plain(F.col(line) if isinstance(line, str) else line))
    parsed = with_line_fields(doubtful, line, prefix=_P)
    reason = F.col(f"{_P}reason")
    return select_where(parsed, reason.isNotNull(), [*keep, reason.alias("reason")])


def is_hot(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Strictly above the Celsius threshold; NaN is never hot (Spark orders NaN above all)."""
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def filter_hot(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               column: str = "temperature") -> DataFrame:
    """Keep readings strictly above ``threshold`` degrees Celsius (exactly 30 is dropped)."""
    return readings.where(is_hot(F.col(column), threshold))


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """((c * 9) / 5) + 32, each step in double arithmetic in this order."""
    return ((celsius * F.lit(9.0)) / F.lit(5.0)) + F.lit(32.0)


def to_fahrenheit(readings: DataFrame, column: str = "temperature") -> DataFrame:
    """Convert the temperature column from Celsius to Fahrenheit; other columns pass through."""
    return readings.withColumn(column, celsius_to_fahrenheit(F.col(column)))


def hot_fahrenheit(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hot readings in Fahrenheit: the threshold is tested in Celsius, before conversion."""
    return to_fahrenheit(filter_hot(readings, threshold))


def hot_or_malformed(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """All that a report and its quarantine need, from one parse of the lines.

    Hot readings in Fahrenheit have a null ``reason`` and null in the columns
    ``keep``, which malformed lines fill; cold readings are left out.
    """
    parsed = with_line_fields(df, line, prefix=_P)
    celsius, reason = F.col(f"{_P}temperature"), F.col(f"{_P}reason")
    malformed = reason.isNotNull()
    return select_where(parsed, malformed | is_hot(celsius), [
        F.col(f"{_P}station").alias("station"), celsius_to_fahrenheit(celsius).alias("temperature"),
        F.col(f"{_P}humidity").alias("humidity"), reason.alias("reason"),
        *[F.when(malformed, F.col(c)).alias(c) for c in keep]])


def split_report_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hot readings and the quarantine that :func:`hot_or_malformed` put in one table."""
    reading = ["station", "temperature", "humidity"]
    kept = [c for c in rows.columns if c not in (*reading, "reason")]
    return rows.where("reason is null").select(reading), rows.where("reason is not null").select(*kept, "reason")
