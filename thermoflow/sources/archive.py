"""Archives of plain text files: one folder per day, one reading line per line.

On storage an archive is a folder of ``YYYY-MM-DD/<name>`` text files.
:func:`read_archive_text` reads such files line by line into the archive table
form (``file_path, line_no, line_text``) that the parsing jobs consume;
:func:`archive_records` writes topic records as such files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators.quality import BOM, utc_day


def read_archive_text(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Read the text files under ``folder`` with matching ``names`` into ``file_path, line_no, line_text``.

    Files of any size are read in blocks by many tasks: counts of lines per
    block give the number of each block's first line.  Only a line feed ends a
    line, and one at the end of a file starts no further line.  Invalid UTF-8
    becomes U+FFFD.  Spark's reader leaves out a byte-order mark at the start of a
    file; where the file is longer than its lines by one, it is put back.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names)
             .option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
                     F.col("_metadata.file_size").alias("_size"), F.monotonically_increasing_id().alias("_id"), "value"))
    blocks = lines.groupBy("file_path", "_size", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    # A file's blocks are few; each learns how many lines lie before it.
    per_file = blocks.groupBy("file_path", "_size").agg(
        F.sum("bytes").alias("_bytes"), F.array_sort(F.collect_list(F.struct("_block", "_first", "lines"))).alias("_blocks"))
    before = F.aggregate(F.slice("_blocks", 1, F.col("_at")), F.lit(0).cast("long"), lambda total, b: total + b["lines"])
    starts = (per_file.select("*", F.posexplode("_blocks").alias("_at", "_this"))
              .select("file_path", "_this._block", (before - F.col("_this._first") + 1).alias("_shift"),
                      ((F.col("_at") == 0) & (F.col("_size") - F.col("_bytes") >= 2)).alias("_marked")))
    number = F.col("_id") + F.col("_shift")
    text = F.make_valid_utf8("value")
    return lines.join(starts, ["file_path", "_block"]).select(
        "file_path", number.alias("line_no"),
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit(BOM), text)).otherwise(text).alias("line_text"))


def archived_days(spark: SparkSession, root: str) -> DataFrame:
    """The lines that :func:`archive_records` wrote under ``root``: ``day, partition_id, line_no, line_text``."""
    name = F.regexp_extract("file_path", r"/(\d+-\d+-\d+)/partition-\d+\.txt$", 1)
    partition = F.regexp_extract("file_path", r"/partition-(\d+)\.txt$", 1)
    return read_archive_text(spark, root, "partition-*.txt").select(
        name.cast("date").alias("day"), partition.cast("int").alias("partition_id"), "line_no", "line_text")


def archive_records(records: DataFrame, root: str) -> None:
    """Write each record's ``value`` as a line of ``<root>/<UTC day>/partition-<id>.txt``, in offset order.

    Records whose value is null or holds a line feed cannot be a line; they go with
    their raw bytes to ``<root>/quarantine/day=<day>``.  A file that exists is never
    written again, so repeating an export changes nothing and one that died is
    completed.  Fails if a file does not hold exactly the given records of its day
    and partition, for example because more have arrived since it was written;
    such a day has to be exported to another folder.

    One task writes each file, streaming through its sorted records.
    """
    spark, root = records.sparkSession, root.rstrip("/")
    rows = records.withColumns({"day": utc_day(F.col("msg_ts")),
                                "_line": F.coalesce(~F.contains(F.col("value"), F.lit("\n")), F.lit(False))})
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    place = ["day", "partition_id"]
    (rows.where("_line").select(*place, "msg_offset", "value").repartition(*place)
     .sortWithinPartitions(*place, "msg_offset").drop("msg_offset")
     .write.partitionBy(*place).option("lineSep", "\n").text(f"{staged}/lines"))
    unfit = rows.where("not _line").select("day", "topic", "partition_id", "msg_offset", "msg_ts", "msg_value")
    unfit.repartition("day").write.partitionBy("day").parquet(f"{staged}/quarantine")
    _publish(spark, staged, root)
    _check_complete(rows, root)


def _publish(spark: SparkSession, staged: str, root: str) -> None:
    """Give staged files their lasting names, unless these exist, and remove the rest of the staging folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def name(status, level: int) -> str:
        """The value in a ``column=value`` folder, ``level`` folders above the file."""
        folder = status.getPath()
        for _ in range(level):
            folder = folder.getParent()
        return folder.getName().split("=", 1)[1]

    moves = [(s, f"{root}/{name(s, 2)}", f"partition-{int(name(s, 1)):05d}.txt")
             for s in files.globStatus(path(f"{staged}/lines/day=*/partition_id=*/part-*"))]
    moves += [(s, f"{root}/quarantine", f"day={name(s, 0)}") for s in files.globStatus(path(f"{staged}/quarantine/day=*"))]
    files.mkdirs(path(f"{root}/quarantine"))
    for status, folder, final in moves:
        files.mkdirs(path(folder))
        target = path(f"{folder}/{final}")
        if not files.exists(target) and not files.rename(status.getPath(), target):
            raise OSError(f"cannot move {status.getPath()} to {target}")
    files.delete(path(staged), True)


def _check_complete(rows: DataFrame, root: str) -> None:
    """Compare count and content of records and archive per day, partition and outcome."""
    spark, place = rows.sparkSession, ["day", "partition_id"]
    unfit = spark.read.schema("partition_id int, msg_value binary, day date").parquet(f"{root}/quarantine")
    given = rows.select(*place, "_line", F.when(F.col("_line"), F.xxhash64("value")).otherwise(F.xxhash64("msg_value")).alias("_hash"))
    kept = (archived_days(spark, root).select(*place, F.lit(True).alias("_line"), F.xxhash64("line_text").alias("_hash"))
            .unionByName(unfit.select(*place, F.lit(False).alias("_line"), F.xxhash64("msg_value").alias("_hash"))))
    sides = given.withColumn("_side", F.lit(1)).unionByName(kept.withColumn("_side", F.lit(-1)))
    content = F.sum(F.col("_side") * F.col("_hash").cast("decimal(19,0)"))
    wrong = (sides.groupBy(*place, "_line").agg(F.sum("_side").alias("missing"), content.alias("_content"),
                                                F.max("_side").alias("_given"))
             .where("_given = 1 and (missing <> 0 or _content <> 0)").first())
    if wrong:
        raise RuntimeError(f"the archive of {wrong.day}, partition {wrong.partition_id}, does not hold its records "
                           f"({wrong.missing} missing)")
