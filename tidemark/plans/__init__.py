"""Query plans: one function per job, taking (spark, base folder of the tables).

Jobs that depend on the processing date take `as_of`, defaulting to the day the landed
topic was captured so that results are reproducible; pass `as_of=None` for today.
"""

# Processing date used by default: the end of the captured topic.
DEFAULT_AS_OF = "2026-03-15"
