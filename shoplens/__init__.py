"""shoplens: Spark jobs over a web shop's service logs and service metrics.

The log is one JSON record per message. ``operators.parse`` turns raw messages into the
canonical ``log`` DataFrame; every other operator takes DataFrames and returns DataFrames,
so the same code serves batch tables and Structured Streaming sources.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
