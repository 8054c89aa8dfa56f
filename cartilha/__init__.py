"""cartilha: a Spark-native engine for layered school literacy data.

Bronze tables and JSON student events are cleaned, deduplicated and enriched
into Silver, and published as a star schema of literacy facts next to
yearly targets (Gold).  Profiling, reconciliation and run metrics sit beside
the layer jobs.  Everything runs as DataFrame and Structured Streaming plans.
"""

__version__ = "0.1.0"
