"""Batch jobs that modify or publish a store. Each is safe to rerun after a failure."""
