"""Data sources and sinks: input tables, landed files, the store and databases."""
