"""Structured Streaming: the broker-record stream, running reports and the
live jobs that keep report tables current, all recovering from checkpoints."""
