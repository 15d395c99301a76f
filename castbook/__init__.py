"""castbook: film-credit analytics on Apache Spark.

Reads landed tab-separated credit lines, saved per-actor count files and a
typed credit feed, and builds the credit reports from them: credits per year,
cast lists per title and the actor leaderboard, plus monitoring, quality,
graph, approximate, incremental and streaming jobs around them.

Sub-packages:

- ``castbook.functions``: column expressions (field splitting, strict integers,
  display names, dates).
- ``castbook.sources``: readers for the landed tables and the text report
  formats, and the text writers.
- ``castbook.operators``: DataFrame-to-DataFrame building blocks.
- ``castbook.plans``: whole jobs over a folder of tables, and the three reports.
- ``castbook.streaming``: incremental and Structured Streaming jobs.
"""

__version__ = "0.1.0"
