"""stockpulse: warehouse productivity analytics on Apache Spark.

Turns raw stock movements, picking lines and stock counts into weighted
worker scores, leaderboards, daily histories, task-duration rankings and
period-over-period reports, and keeps a live leaderboard and a
de-duplicated movement snapshot current with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
native Spark expressions, so Catalyst can push filters into the scans,
prune columns and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
