"""Flight-difficulty scoring and table analytics as Spark DataFrame transformations.

The package rolls bookings, service requests and bags up to one row per departure, derives
operational features, normalises them within each day, and ranks and classes flights by a
weighted score. Around that sit generic operators for any Spark table: profiling, data quality,
outliers, correlation, segment and cohort analysis, Pareto views and lexicon sentiment.

Layout:

- ``sources``: readers and writers (Parquet, typed CSV, JSON, text).
- ``functions``: column expressions shared by the operators.
- ``operators``: generic ``DataFrame -> DataFrame`` operators that take column names.
- ``plans``: the flight layer (facts, features, scoring, reports, bundles, batch jobs).
- ``streaming``: Structured Streaming versions of the bag roll-up and the scorer.
- ``runs``: one function per named query, taking ``(spark, folder)``.
"""

from turnscope.config import DEFAULT_CONFIG, ScoringConfig

__all__ = ["DEFAULT_CONFIG", "ScoringConfig"]
