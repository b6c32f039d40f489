"""netpulse: packet-traffic analytics on Spark.

Packets arrive as topic records (one JSON object per packet) or as capture
files.  The library decodes them, labels each packet by direction, size,
address class and service, rolls them up into one-minute statistics and
answers the usual traffic questions (top talkers, service mix, per-minute
metrics, z-score anomalies) as DataFrame functions that run the same way on
batch and streaming input wherever Spark allows.

Layout:

* ``functions``  column-expression helpers (labels, time parsing, IPv4, bytes)
* ``sources``    table, topic and capture-file readers
* ``operators``  DataFrame -> DataFrame building blocks (enrich, rollup, ...)
* ``plans``      the reports and jobs, composed from operators
* ``streaming``  Structured Streaming jobs and sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
