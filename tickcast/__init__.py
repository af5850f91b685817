"""tickcast: market trade ticks on Spark, from raw feed frames to checked price extracts.

The library is a set of DataFrame-in, DataFrame-out functions that run the same
on batch tables and on Structured Streaming inputs:

* ``functions``  column expressions: strict JSON typing, epoch conversions, rounding.
* ``sources``    readers and writers: Parquet tables, landed frame files, the tick
                 topic, JDBC append, atomic-as-possible table refresh.
* ``operators``  the work itself: decoding, per-symbol ordering with skew-safe
                 chunks, rolling windows, ARIMA and boosted-tree forecasts,
                 quality checks and reports.
* ``plans``      whole jobs composed from operators, one function per job.
* ``streaming``  the stateful streaming jobs and their checkpointed state.
"""

__version__ = "0.1.0"
