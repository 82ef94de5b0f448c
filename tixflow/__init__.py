"""tixflow — service-desk ticket analytics on Apache Spark.

Raw ticket extracts become a cleaned silver table, a star schema and feature marts; on top of them the
library computes service-level rules, profiling tables, recurrence, daily and per-team volume
forecasts with rolling backtests, workload pressure, clusters, risk-score evaluation tables, and the
dashboard results. Every operator is a DataFrame-to-DataFrame function built on Spark SQL.
"""

__version__ = "0.1.0"
