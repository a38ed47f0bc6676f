"""rollcall: participation analytics for recurring events on Apache Spark.

Weekly games are recorded as one form per league and week: host venue, date,
whether the game was on, the winner, and one roster line per player with an
attending and an eating reply.  The package reads those forms (also straight
from zipped ``.xlsx`` workbooks), validates them, resolves name aliases and
computes leaderboards, rates, co-attendance, recency and streak reports over
fiscal timeframes.

Layout:

* ``rollcall.sources``   -- table readers, archive and workbook readers, report sinks
* ``rollcall.functions`` -- column expressions shared by the operators
* ``rollcall.operators`` -- ``DataFrame -> DataFrame`` operators
* ``rollcall.plans``     -- named jobs ``(spark, data_dir) -> DataFrame`` that read
  the tables and compose operators
* ``rollcall.streaming`` -- Structured Streaming versions of ingest and the
  attendance board
"""

__version__ = "0.1.0"
