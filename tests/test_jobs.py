"""Streaming and incremental jobs end in the same state as their batch forms."""

import math

import pytest

from tests import model
from thermoflow.operators import totals as TT
from thermoflow.plans import incremental, readings
from thermoflow.sources import tables


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close_totals(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert x["count"] == y["count"], k
        for f in ("temperatures", "humidities"):
            if math.isnan(x[f]) or math.isnan(y[f]):
                assert math.isnan(x[f]) and math.isnan(y[f]), k
            else:
                assert x[f] == pytest.approx(y[f], rel=1e-9), k


def totals_dict(df):
    return {r.station: r.asDict() for r in df.collect()}


def test_incremental_merge_equals_batch_totals(spark, sf001):
    close_totals(totals_dict(incremental.incremental_station_totals_merge(spark, sf001)),
                 totals_dict(readings.station_totals(spark, sf001)))


def same_report(report, hot):
    means = TT.station_means(TT.station_totals(hot, exact=True)).collect()
    model.same_sentences(as_dict(report, "key", "value"), {r.station: (r.mean_temperature, r.mean_humidity) for r in means})
