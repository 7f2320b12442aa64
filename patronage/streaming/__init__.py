"""Structured Streaming jobs that read a shop's tables as file sources.

Each job processes new files, updates its tables in ``output_dir`` and returns their contents. When rerun
with the same ``output_dir``, it resumes from its checkpoint; with ``trigger_seconds`` it runs until
stopped. Every sink is idempotent, so an interruption at any point causes neither data loss nor
duplicates.

Purchases can arrive weeks late and must not be dropped, so there are no watermarks. Spark's state store
holds only one small row per customer. Per-event state is kept in an ``Ledger`` table.
"""
