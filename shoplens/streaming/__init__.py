"""Structured Streaming forms of the log jobs: windowed counts closed by the watermark,
running counters, ordered per-key state, request assembly and alarms."""
