"""Replay-safe sinks: versioned upsert tables, append tables, per-day counter
hashes and the consumer offset ledger."""
