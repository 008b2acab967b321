"""Text archives written from topic records, and readings recovered from batched lines."""

import datetime as dt
import math
import pathlib
from collections import defaultdict

import pytest

from tests import model
from thermoflow.operators.batches import batched_readings
from thermoflow.plans import feeds, sources
from thermoflow.sources.archive import archive_records, archived_days, read_archive_text

RECORD = "topic string, partition_id int, msg_offset long, msg_ts timestamp, msg_value binary, value string"


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def contents(root):
    return {str(f.relative_to(root)): (f.stat().st_mtime_ns, f.read_bytes())
            for f in pathlib.Path(root).rglob("*") if f.is_file() and not f.name.startswith((".", "_"))}


def test_the_topic_is_archived_by_day_and_partition(spark, tables_dir, tmp_path):
    files, unfit = defaultdict(list), []
    for r in spark.read.parquet(f"{tables_dir}/weather_data.parquet").orderBy("msg_offset").collect():
        text = model.decode(r.msg_value)
        if text is None or "\n" in text:
            unfit.append((r.partition_id, r.msg_offset, r.msg_value))
        else:
            files[r.msg_ts.date(), r.partition_id].append(text)
    root = str(tmp_path / "archive")
    rows = sources.topic_archive_export(spark, tables_dir, root).collect()
    assert {(r.day, r.partition_id, r.line_no): r.line_text for r in rows} == {
        (*place, i): line for place, lines in files.items() for i, line in enumerate(lines, 1)}
    assert len(rows) == sum(map(len, files.values()))
    for (day, partition), lines in files.items():
        stored = pathlib.Path(root, str(day), f"partition-{partition:05d}.txt").read_bytes()
        assert stored == "".join(f"{line}\n" for line in lines).encode()
    kept = spark.read.parquet(f"{root}/quarantine").collect()
    assert sorted(map(str, unfit)) == sorted(str((r.partition_id, r.msg_offset, r.msg_value)) for r in kept)

    before = contents(root)
    again = sources.topic_archive_export(spark, tables_dir, root)
    assert contents(root) == before and again.count() == len(rows)
    assert not list(pathlib.Path(root).glob("_staged*"))


def test_an_export_completes_days_but_never_changes_them(spark, tmp_path):
    root, at = str(tmp_path / "archive"), dt.datetime(2026, 3, 1, 23, 59)

    def records(*given):
        return spark.createDataFrame([("t", 0, offset, at + dt.timedelta(days=day), None if line is None else line.encode(), line)
                                      for offset, day, line in given], RECORD)

    first = [(1, 0, "\ufeffa,1,2\r"), (2, 0, ""), (3, 1, "b"), (4, 0, None), (5, 0, "two\nlines"), (6, 0, " ")]
    archive_records(records(*first), root)
    archive_records(records(*first, (7, 2, "c")), root)
    assert sorted((r.day.day, r.line_no, r.line_text) for r in archived_days(spark, root).collect()) == [
        (1, 1, "\ufeffa,1,2\r"), (1, 2, ""), (1, 3, " "), (2, 1, "b"), (3, 1, "c")]
    before = contents(root)
    with pytest.raises(RuntimeError, match="2026-03-02, partition 0, does not hold its records"):
        archive_records(records(*first, (8, 1, "late")), root)
    assert contents(root) == before
    archive_records(records((7, 2, "c")), root)  # the broker has deleted the older days
    archive_records(records((7, 2, "c")).where("false"), str(tmp_path / "empty"))
    assert archived_days(spark, str(tmp_path / "empty")).count() == 0


def test_files_are_numbered_across_blocks(spark, tmp_path):
    lines = {"a.txt": [f"{i}" * (i % 7) for i in range(3000)], "b.txt": ["\ufeff", "", "x\r"], "empty.txt": [],
             "c.txt": ["\ufeffonly line"]}
    for name, rows in lines.items():
        (tmp_path / name).write_text("\n".join(rows) + ("\n" if name != "c.txt" and rows else ""), newline="")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        got = read_archive_text(spark, str(tmp_path)).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.line_text) for r in got) == sorted(
        (name, i, line) for name, rows in lines.items() for i, line in enumerate(rows, 1))


def batch(line):
    """The readings of a batched line with their own text, or none."""
    fields = line.rstrip(",").split(",") if line else []
    groups = [",".join(fields[i:i + 3]) for i in range(0, len(fields), 3)]
    parsed = [(f[0], model.number(f[1]), model.number(f[2])) for f in (g.split(",") for g in groups) if len(f) == 3]
    whole = len(groups) > 1 and len(parsed) == len(groups) and all(None not in p and p[0] == fields[0] for p in parsed)
    return [(i, *p, g) for i, (p, g) in enumerate(zip(parsed, groups, strict=True), 1)] if whole else []


def shown(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows)


def test_batched_readings_of_topic_and_archive(spark, tables_dir):
    lines = [("weather_data", str(r.partition_id), r.msg_offset, model.decode(r.msg_value))
             for r in spark.read.parquet(f"{tables_dir}/weather_data.parquet").collect()]
    lines += [("weather_files", r.file_path, r.line_no, r.line_text)
              for r in spark.read.parquet(f"{tables_dir}/weather_files.parquet").collect()]
    expected = shown((*place, *item) for *place, line in lines for item in batch(line)[1:])
    assert expected and shown(feeds.batched_reading_recovery(spark, tables_dir).collect()) == expected


def test_only_whole_batches_of_one_station_are_recovered(spark):
    lines = ["a,1,2,a, 3 ,NaN\r,,", "a,1,2,b,3,4", "a,1,2,a,x,4", "a,1,2,a,3", "a,1,2", "a,1,2,3.7,ok,1", "", None, ",,,,,,",
             ",1,2,,3,4", "s" + ",1,2,s" * 999 + ",1e3,0x1p1"]
    got = batched_readings(spark.createDataFrame(list(enumerate(lines)), "id int, line string"), "line", ["id"]).collect()
    assert shown(got) == shown((i, *item) for i, line in enumerate(lines) for item in batch(line)[1:])
    assert {r.id for r in got} == {0, 9, 10} and len(got) == 1001
