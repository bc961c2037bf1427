"""txrisk: transaction-risk analytics on Spark.

Profiles labelled card transactions, builds per-card history features, trains
and evaluates class-weighted classifiers, picks cost-optimal alert thresholds,
and scores the live message feed into alerts and monitoring tables. Every
operator is a DataFrame -> DataFrame function, so batch and streaming jobs
share one set of definitions.
"""

__version__ = "0.1.0"
