"""DataFrame operators over the canonical log and the metric samples."""
