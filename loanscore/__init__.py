"""loanscore: loan-default scoring on Spark.

Builds per-applicant features from loan and payment history, ingests a mixed
NDJSON feed into keyed collections with Structured Streaming, trains, tunes,
blends, evaluates and explains classifiers with Spark ML, and returns every
result and report as a DataFrame.
"""

__version__ = "0.1.0"
