"""lapsekit: churn and retention analytics for order-line data, built on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs that read a folder of tables (``plans``) and Structured
Streaming jobs (``streaming``).
"""

from lapsekit.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
