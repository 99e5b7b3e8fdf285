"""Jobs: each reads a folder of tables, runs operators and writes or returns tables."""
