"""boxoffice: ticket-sales analytics on Spark.

Saved vendor reports (HTML pages, JSON payloads, dashboard snapshots) are turned into
typed rows, matched to a catalogue of shows and folded into a daily sales ledger with
running totals, availability, occupancy and data-quality flags.

Every operator is a plain function from DataFrames to a DataFrame, so jobs compose
with ``DataFrame.transform`` and Catalyst sees one lazy plan per job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
