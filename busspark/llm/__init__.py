"""Text-corpus preparation on Spark: sharding, scoring, deduplication and tokenisation."""
