"""Typed access to JSON payload fields, checked per field.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON
type of every field (string, number, null, object ...).  That makes the codec
rules exact: a station must be a JSON string, a number may be a JSON number
or a numeric string, and an absent or null number reads as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import parse_number

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_object(text: Column) -> Column:
    """VARIANT of a payload that is exactly one JSON object, else null.

    The text is parsed as the first element of an array whose second element is
    its hash: any further value or bracket in the text would move or break that.
    White space around the object is allowed.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(pair, "$[0]", "variant")
    return F.when((F.try_variant_get(pair, "$[1]", "long") == mark)
                  & F.schema_of_variant(first).startswith("OBJECT"), first)


def field_type(variant: Column, name: str) -> Column:
    """JSON type name of a top-level field; null when absent, VOID for JSON null."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def unknown_fields(text: Column, allowed: tuple[str, ...]) -> Column:
    """True when the object has a top-level field outside ``allowed``."""
    return F.exists(F.json_object_keys(text), lambda k: ~k.isin(*allowed))


def number_field(variant: Column, name: str, kind: Column | None = None) -> Column:
    """The field as a double: JSON number, numeric string, or 0.0 when absent/null.

    Null means the field holds something else (boolean, object, bad text).
    ``kind`` may pass the already computed :func:`field_type`.
    """
    kind = field_type(variant, name) if kind is None else kind
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(0.0))
            .when(kind.rlike(_NUMERIC_TYPES), F.try_variant_get(variant, f"$.{name}", "double"))
            .when(kind == "STRING", parse_number(F.try_variant_get(variant, f"$.{name}", "string"))))


def with_object_fields(df: DataFrame, text: Column, names: tuple[str, ...], allowed: tuple[str, ...]) -> DataFrame:
    """Stage the parse of a JSON payload: text, VARIANT, shape checks and field types.

    Adds ``_text, _v, _object, _unknown`` and ``_k_<name>`` (JSON type of each
    field), each computed once per row in its own projection.
    """
    staged = df.withColumn("_text", text).withColumn("_v", parse_object(F.col("_text")))
    t, v = F.col("_text"), F.col("_v")
    return staged.select("*", v.isNotNull().alias("_object"),
                         unknown_fields(t, allowed).alias("_unknown"),
                         *[field_type(v, n).alias(f"_k_{n}") for n in names])
