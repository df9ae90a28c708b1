"""Readers for the shop's raw inputs: the log topic, archived log files, result-table topics, metrics."""
