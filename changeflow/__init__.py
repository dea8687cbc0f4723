"""changeflow: change-data-capture analytics on Spark.

Decodes JSON change messages of a fitness app's ``user`` and ``activity``
tables, joins workouts to user profiles in batch and on streams,
keeps the joined table exactly once across restarts, and derives per-city
leaderboards, change-log maintenance (merges, versions, cascades) and data
quality reports from it. Everything is DataFrame / SQL work that Spark plans
and distributes; no row is pulled through Spark's driver.
"""

__version__ = "0.1.0"
