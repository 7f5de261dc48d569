"""Web-traffic analytics on Spark.

The package turns raw web-traffic inputs into reports, entirely as DataFrame
and Structured Streaming jobs:

* navigation edges (page-to-page move counts) -> entry pages, transitions,
  exits, funnels, per-page flow and graph measures (``operators.navigation``,
  ``operators.graph``);
* hourly pageview dump lines -> numbered, parsed and validated records,
  quality profiles and hourly totals (``operators.parsing``,
  ``operators.profiling``);
* a pageview message topic -> decoded, unwrapped and cleaned events, topic
  audits and approximate statistics (``operators.messages``);
* the semi-structured raw table and the session table -> backfills, load
  audits and session reports (``operators.raw``, ``operators.sessions``,
  ``operators.reports``);
* live sessionization, the topic-to-table bridge and running counts as
  checkpointed streaming queries (``streaming``).

Every operator is a function from DataFrames to a DataFrame; sources and
sinks (``sources``) and whole jobs (``plans``) keep I/O at the edges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
