"""Reusable DataFrame transformations. Reading and writing are handled by the jobs."""
