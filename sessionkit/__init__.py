"""Clickstream and snapshot analytics on Spark.

Sessionize event logs by inactivity gap, product change or a caller's rule;
report session metrics; mark the latest record per key; diff table snapshots.
Every operator is a lazy DataFrame transformation made of built-in Spark
expressions, so Catalyst plans it and results never depend on partitioning.
"""

__version__ = "0.1.0"
