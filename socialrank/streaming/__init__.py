"""Structured Streaming jobs over topic folders: fetch, parse, ingest and windowed monitors.

Each job reads a topic folder with an explicit schema and writes through ``foreachBatch``
into per-epoch parts, so a micro-batch that is re-run after a failure replaces its own
output instead of adding to it; the checkpoint folder records which epochs are committed.
"""
