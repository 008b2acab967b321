"""Stage audit of the station job: what each of its six stages sees.

Stages, in order: READ (raw records), CONVERT (typed readings), FILTER (hot
readings), MAP_TO_FAHRENHEIT (hot readings in Fahrenheit), AGGREGATE
(per-station totals) and SUMMARIZE (summary sentences).  The running report
counts its own stages (``streaming.reports.counted_report``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.lines import with_line_fields
from thermoflow.functions.rows import select_where
from thermoflow.functions.text import reading_line
from thermoflow.operators.codecs import totals_json
from thermoflow.operators.readings import celsius_to_fahrenheit, is_hot
from thermoflow.operators.totals import station_totals, summaries_from_totals

# The six stage labels of the job, in pipeline order.
STAGES = ("READ", "CONVERT", "FILTER", "MAP_TO_FAHRENHEIT", "AGGREGATE", "SUMMARIZE")


def trace_line(stage: Column, key: Column, value: Column) -> Column:
    """``[STAGE]: {key: K, value: V}`` with null printed as ``null``."""
    return F.concat(F.lit("["), stage, F.lit("]: {key: "), F.coalesce(key, F.lit("null")),
                    F.lit(", value: "), F.coalesce(value, F.lit("null")), F.lit("}"))


def _entry(stage: str, key: Column, value: Column, when: Column | None = None) -> Column:
    row = F.struct(F.lit(stage).alias("stage"), key.alias("key"), value.alias("value"))
    return row if when is None else F.when(when, row)


def stage_trace(records: DataFrame) -> DataFrame:
    """Audit rows of every stage for decoded records (``key``, ``value``).

    The four per-record stages come from one pass over the records (one
    generator row per stage a record reaches); the two per-station stages
    come from the totals aggregate.
    """
    parsed = with_line_fields(records.select("key", "value"), "value", prefix="_p_")
    ok = F.col("_p_reason").isNull()
    st, t, h = F.col("_p_station"), F.col("_p_temperature"), F.col("_p_humidity")
    hot = ok & is_hot(t)
    entries = F.filter(F.array(
        _entry("READ", F.col("key"), F.col("value")),
        _entry("CONVERT", F.col("key"), reading_line(st, t, h), ok),
        _entry("FILTER", F.col("key"), reading_line(st, t, h), hot),
        _entry("MAP_TO_FAHRENHEIT", F.col("key"), reading_line(st, celsius_to_fahrenheit(t), h), hot),
    ), lambda e: e.isNotNull())
    per_record = parsed.select(F.inline(entries))
    hot_f = select_where(parsed, hot, [st.alias("station"), celsius_to_fahrenheit(t).alias("temperature"),
                                       h.alias("humidity")])
    totals = station_totals(hot_f)
    aggregate = totals.select(F.lit("AGGREGATE").alias("stage"), F.col("station").alias("key"),
                              totals_json(F.col("count"), F.col("temperatures"), F.col("humidities")).alias("value"))
    summarize = summaries_from_totals(totals).select(F.lit("SUMMARIZE").alias("stage"), "key", "value")
    rows = per_record.unionByName(aggregate).unionByName(summarize)
    return rows.withColumn("line", trace_line(F.col("stage"), F.col("key"), F.col("value")))


def stage_counts(records: DataFrame) -> DataFrame:
    """Row counts per stage over decoded records, in one aggregation pass."""
    parsed = with_line_fields(records.select("value"), "value", prefix="_p_")
    ok = F.col("_p_reason").isNull()
    hot = ok & is_hot(F.col("_p_temperature"))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("READ"),
        F.count_if(ok).alias("CONVERT"),
        F.count_if(hot).alias("FILTER"),
        F.count_distinct(F.when(hot, F.col("_p_station"))).alias("AGGREGATE"),
    )
    return counts.select(F.inline(F.array(
        *[F.struct(F.lit(s).alias("stage"), F.col(c).alias("rows")) for s, c in (
            ("READ", "READ"), ("CONVERT", "CONVERT"), ("FILTER", "FILTER"),
            ("MAP_TO_FAHRENHEIT", "FILTER"), ("AGGREGATE", "AGGREGATE"), ("SUMMARIZE", "AGGREGATE"))])))
