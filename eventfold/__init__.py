"""eventfold: event-sourced to-do logs as Spark jobs.

User actions become transactions of entity-attribute-value facts; facts fold
into entity changelogs and current or past entity state.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own DataFrame API, so
Catalyst plans it and the same code serves batch tables and streams.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
