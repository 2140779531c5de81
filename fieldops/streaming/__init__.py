"""Structured Streaming forms of the jobs: keyed state, checkpointed sinks."""
