"""Incident analytics on Spark.

Typed ingest of raw export lines, frequency profiles, location clustering,
Holt-Winters forecasting, typo-tolerant search and a word-vector concept
filter, each as DataFrame jobs; see :mod:`blotter.plans.jobs`.
"""
