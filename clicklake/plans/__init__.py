"""Whole runs: the batch load, compaction, incremental refresh and materialization."""
