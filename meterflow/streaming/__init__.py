"""Structured Streaming jobs.

Each takes a streaming DataFrame and returns a writer, to which the caller adds a checkpoint and a
trigger; ``replay.run_available_now`` does so for a run that processes all available data and stops.

Readings can arrive arbitrarily late, so no job uses a watermark. Unbounded state is therefore kept
in day-partitioned tables rather than Spark's state store, and each micro-batch reads only the
partitions it needs. Every job is idempotent if a micro-batch is delivered twice.
"""
