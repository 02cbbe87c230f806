"""Flight punctuality analytics on Apache Spark.

The package profiles and validates flight exports, enriches them with carrier
and airport reference data, derives pre-departure features, ranks carriers,
airports and routes by delay, trains and compares delay classifiers, clusters
airports by operating profile and keeps key summaries current over streams of
export files. Every step is a Spark DataFrame job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
