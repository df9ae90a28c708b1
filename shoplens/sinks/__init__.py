"""Writers of results: stored tables, the raw-log archive and keyed topic messages."""
