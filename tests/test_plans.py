"""Physical plans: one shuffle per report, pruned scans, no Python in the hot path."""

from thermoflow.plans import readings as P
from thermoflow.sources.archive import read_archive_text


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_one_exchange_and_pruned_scan(spark, sf001):
    plan = plan_text(P.station_summaries(spark, sf001))
    assert plan.count("Exchange hashpartitioning(station") == 1
    assert plan.count("Exchange") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "partial_count" in plan


def test_strict_report_keeps_guard_below_filter(spark, sf001):
    plan = plan_text(P.hot_station_report(spark, sf001))
    assert plan.index("raise_error") > plan.index("Filter")


def test_read_archive_text(spark, tmp_path):
    folder = tmp_path / "archive" / "2026-02-02"
    folder.mkdir(parents=True)
    (folder / "collector-0001-0000.csv").write_bytes(
        b"\xef\xbb\xbfstation,temperature,humidity\r\na,31,50\r\nb,\xff,1\r\n")
    rows = read_archive_text(spark, str(tmp_path / "archive")).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert rows[0].line_text == "\ufeffstation,temperature,humidity\r"
    assert rows[2].line_text == "b,\ufffd,1\r"
