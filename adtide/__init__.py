"""adtide: daily advertising reports that are restated over time, built on Spark.

The package computes the daily ad report from raw event tables, parses raw
JSON-lines deliveries, keeps every delivery as a dated snapshot, checks its
volume, publishes it into a current table by replacing only the dates it
covers, and tracks the ingest ledger so that interrupted runs resume.
Every function takes and returns DataFrames; I/O sits at the edges.
"""

__all__ = ["schema"]
