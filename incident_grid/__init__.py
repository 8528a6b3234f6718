"""Spark-native geospatial incident analytics.

Incident reports, map layers, small-area boundaries and census extracts are
turned into area-month panels, metric grids, spatial joins, analysis reports
and models, all as DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
