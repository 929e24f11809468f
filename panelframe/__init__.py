"""Longitudinal (repeated-measures) data preparation and analysis on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (generic
DataFrame operators), ``sources`` (readers and writers), ``plans`` (the
study's batch jobs) and ``streaming`` (the continuous ingest jobs).
"""

__version__ = "0.1.0"
