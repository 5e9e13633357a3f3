"""riskweave: behavioural anomaly analytics for access logs on Apache Spark.

The package turns an access log of users, service accounts and devices into
per-event behaviour features, finds known attack patterns, trains detectors
that score each event, explains the scores, measures detection quality and
answers analyst queries over the stored alerts.

Layout:

* ``functions``  - Column helpers (rounding, distances, calendar, severity).
* ``sources``    - readers and writers of the log, the CSV uploads and the alert store.
* ``operators``  - DataFrame -> DataFrame building blocks (features, patterns,
  metrics, explanations, models).
* ``plans``      - jobs that read the tables of a data folder and run one
  operator chain; each takes ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over the live event feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
