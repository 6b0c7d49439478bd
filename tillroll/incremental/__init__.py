"""Persisted tables that are bootstrapped from the history and updated incrementally in batches.

All tables are built on a ledger of the clean lines ingested so far. The ledger emits only new lines,
so redelivered lines are deduplicated and replaying a batch is idempotent. The history is batch 0.
"""
