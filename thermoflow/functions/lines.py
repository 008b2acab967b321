"""The reading line grammar: ``station,celsius,humidity``.

The line is split at every comma and trailing empty fields are dropped.  It
is malformed when it is null, has fewer than three fields, or when field 2
or 3 is not a number.  Field 1 is the station, verbatim (it may be empty or
padded); fields after the third are ignored.  There is no quoting, header
handling or range check, so a decimal comma shifts the fields.

Parsing is staged as successive projections (tokens, trimmed fields,
numbers, reason) so that each step runs once per row: inside one ``CASE``
expression Spark would re-evaluate the split and the regular expressions in
every branch.  Most lines are plain, which one regular expression tells;
their fields need no splitting, trimming or further checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import NUMBER_PATTERN, java_trim

# Reasons a line is malformed, in the order they are checked.
LINE_REASONS = ("null_value", "too_few_fields", "bad_temperature", "bad_humidity")
# Names of the columns added by :func:`with_line_fields`.
FIELDS = ("station", "temperature", "humidity", "reason")


# Lines that are well-formed at first sight: a station and two plain decimal numbers.
PLAIN_LINE = r"^[^,]*+,-?[0-9]{1,15}+(?:\.[0-9]{1,15}+)?+,-?[0-9]{1,15}+(?:\.[0-9]{1,15}+)?+\z"


def is_plain(line: Column) -> Column:
    """True for most well-formed lines and false for every malformed one, at a fraction of a parse."""
    return F.coalesce(line.rlike(PLAIN_LINE), F.lit(False))


def not_plain(line: Column) -> Column:
    """The lines that only a full parse can judge."""
    return ~is_plain(line)


def line_tokens(line: Column) -> Column:
    """At most four tokens: the three fields and the unparsed rest of the line.

    Only the first three fields matter, so a line of thousands of fields is
    never split further.  Trailing commas are removed first, which is the
    same as dropping trailing empty fields.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",", 4)


def trimmed_number(t: Column) -> Column:
    """Double value of an already trimmed number field; null when not a number."""
    return (F.when(~t.rlike(NUMBER_PATTERN), F.lit(None).cast("double"))
            .when(t.endswith("NaN"), F.lit(float("nan")))
            .when(t.startswith("-") & t.endswith("Infinity"), F.lit(float("-inf")))
            .when(t.endswith("Infinity"), F.lit(float("inf")))
            .otherwise(t.try_cast("double")))


def with_line_fields(df: DataFrame, line: Column | str, prefix: str = "") -> DataFrame:
    """Add ``station, temperature, humidity, reason`` (with ``prefix``) parsed from ``line``.

    ``reason`` is null for a well-formed line and names the first failing
    check otherwise; the reading columns are then null.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    plain = F.col("_plain")
    seen = df.withColumn("_line_text", line_col).withColumn("_plain", is_plain(F.col("_line_text")))
    text = F.col("_line_text")
    tok = seen.withColumn("_tok", F.when(~plain, line_tokens(text)))
    texts = tok.select(
        "*", F.when(plain, 3).otherwise(F.size("_tok")).alias("_n"),
        F.when(plain, F.substring_index(text, ",", 1)).otherwise(F.get("_tok", 0)).alias("_station"),
        F.when(plain, F.substring_index(F.substring_index(text, ",", 2), ",", -1))
        .otherwise(java_trim(F.get("_tok", 1))).alias("_ttxt"),
        F.when(plain, F.substring_index(text, ",", -1)).otherwise(java_trim(F.get("_tok", 2))).alias("_htxt"))
    nums = texts.select("*", *[F.when(plain, F.col(t).try_cast("double")).otherwise(trimmed_number(F.col(t))).alias(n)
                               for t, n in (("_ttxt", "_t"), ("_htxt", "_h"))])
    reason = (F.when(text.isNull(), F.lit("null_value"))
              .when(F.col("_n") < 3, F.lit("too_few_fields"))
              .when(F.col("_t").isNull(), F.lit("bad_temperature"))
              .when(F.col("_h").isNull(), F.lit("bad_humidity")))
    with_reason = nums.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    return with_reason.select(
        *[F.col(c) for c in df.columns],
        F.when(ok, F.col("_station")).alias(f"{prefix}station"),
        F.when(ok, F.col("_t")).alias(f"{prefix}temperature"),
        F.when(ok, F.col("_h")).alias(f"{prefix}humidity"),
        F.col("_reason").alias(f"{prefix}reason"),
    )
