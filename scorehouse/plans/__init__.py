"""End-to-end jobs. Each public job takes ``(spark, base)``, where ``base`` is the folder
holding the source tables as ``<name>.parquet``, and returns a DataFrame."""
