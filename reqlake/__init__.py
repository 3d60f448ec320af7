"""reqlake: HTTP request telemetry analytics on Spark.

Loads reverse-proxy request logs by UTC day into a date-partitioned Parquet
archive that is safe to reload, standardises them in a staging view, builds
hourly traffic, exact daily latency percentiles, daily error rates and
per-upstream summaries, evaluates declarative data checks, and publishes the
results to serving tables only when every check passes.

Every step is an ordinary DataFrame transformation, so Catalyst plans the
scans, pushes filters into Parquet and picks the shuffle strategy.
"""

__version__ = "0.1.0"
