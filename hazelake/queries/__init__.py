"""Entry points that run each job and analysis on a snapshot, given ``(spark, data_dir)``.

``data_dir`` is a read-only :class:`~hazelake.sources.snapshot.Snapshot` folder. Jobs that write run
against a working copy under the shared checkpoint folder and return the results read back from it.
Reference times and thresholds are keyword arguments.
"""
