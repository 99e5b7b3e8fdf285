"""busspark: bus fleet telemetry ingestion and quality checks on Apache Spark.

GPS readings and stop events arrive as message topics (or landed JSON dumps and
fetched HTML pages). The jobs decode them, type them, apply the row-, trip- and
batch-level quality rules, and load deduplicated BreadCrumb, Trip and Stop
tables plus the trip view that joins them. Every job is a chain of DataFrame
transformations, so the same code runs in batch and inside Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
