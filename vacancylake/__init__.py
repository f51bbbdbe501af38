"""Spark-native processing of job-vacancy feeds.

The package turns landed feed responses into an immutable, deduplicated event log, keeps one
current-state row per advertisement under a conservative ordering rule, checks the stored tables
for constraint violations and answers labour-market questions about roles, skills, cities,
employers and publication trends. Every job is a function from DataFrames to DataFrames, so
Catalyst plans it and the cluster runs it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
