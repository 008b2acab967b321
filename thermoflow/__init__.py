"""thermoflow: station-reading analytics on Apache Spark.

Raw ``station,celsius,humidity`` records arrive from message topics, JSON
devices and archived collector files.  The library parses them with the
exact line grammar of the station job, keeps hot readings (above 30 degrees
Celsius), converts them to Fahrenheit and keeps per-station counts, sums
and means, published as keyed summary sentences.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so the same code serves batch tables and Structured Streaming.

Sub-packages:

* ``functions``  - column expressions: UTF-8 decoding, the number grammar,
  the line parser, JSON field extraction, fixed-point and JSON number text.
* ``sources``    - readers and writers for topic tables, Kafka, archive
  files and keyed-record sinks.
* ``operators``  - typed readings, totals and means, codecs, changelog
  compaction, data-quality audits, time series and statistics.
* ``plans``      - whole jobs over a folder of input tables.
* ``streaming``  - the checkpointed streaming forms of the jobs.
"""

__version__ = "0.1.0"
