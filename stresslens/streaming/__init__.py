"""Structured Streaming: folder and socket sources, windowed word counts, exactly-once ingest."""
