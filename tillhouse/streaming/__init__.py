"""Streaming jobs that update a store from incoming files with exactly-once semantics."""
