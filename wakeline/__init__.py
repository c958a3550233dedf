"""wakeline: incremental cleaning, enrichment and analysis of vessel position tracks on Spark.

The library is a set of DataFrame -> DataFrame operators (``wakeline.operators``), column
expressions (``wakeline.functions``), readers and an atomic two-table store
(``wakeline.sources``), composed load jobs and reports (``wakeline.plans``) and Structured
Streaming jobs (``wakeline.streaming``).
"""

__version__ = "0.1.0"
