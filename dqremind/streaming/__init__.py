"""Incremental versions of the history-driven jobs, fed by Structured Streaming."""
