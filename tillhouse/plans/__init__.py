"""Batch jobs. Each updates a store atomically: readers see all of its changes or none."""
