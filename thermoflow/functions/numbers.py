"""The number grammar of a reading field.

A field is a number when, after trimming every character up to U+0020 from
both ends, it is an optional sign followed by ``NaN``, ``Infinity``, ASCII
decimal digits with an optional point and optional exponent, or a
hexadecimal float (``0x1.8p1``); the last two may end in one of ``fFdD``.
Spark's own cast is more lenient (``nan``, ``inf``, ``1_0`` variants), so the
grammar is checked with a regular expression before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a number field: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Floating-point literal grammar accepted for a number field.
NUMBER_PATTERN = (
    r"^[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$"
)


def java_trim(col: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, LF, controls) at both ends.

    Most texts have none there, which their first and last character tell much
    faster than trimming does.
    """
    clean = (col >= F.lit("!")) & (F.substring(col, -1, 1) >= F.lit("!"))
    return F.when(clean, col).otherwise(F.btrim(col, F.lit(TRIM_CHARS)))


def parse_number(text: Column) -> Column:
    """Parse a number field into a double; null when it is not a number.

    NaN and the infinities are mapped explicitly so that a sign on ``NaN``
    and on ``Infinity`` is honoured whatever the cast accepts.
    """
    t = java_trim(text)
    return (F.when(~t.rlike(NUMBER_PATTERN), F.lit(None).cast("double"))
            .when(t.endswith("NaN"), F.lit(float("nan")))
            .when(t.rlike(r"^-Infinity$"), F.lit(float("-inf")))
            .when(t.endswith("Infinity"), F.lit(float("inf")))
            .otherwise(t.try_cast("double")))
