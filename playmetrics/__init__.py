"""Game and app event-log analytics on Spark.

From date-partitioned raw event logs the package computes daily new users,
daily, weekly and monthly active users and day-N cohort retention, keeps
de-duplicated per-user detail tables, publishes reports so any day or range
can be re-run safely, and cleans and enriches time columns.  Everything is
expressed with DataFrame operations so Catalyst plans it and the work is
spread over the cluster.
"""

__all__ = ["schema"]
