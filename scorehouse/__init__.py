"""Spark-native loading, normalising and reporting of model-evaluation results.

Result files are mapped onto a relational warehouse of entities (tools, models,
datasets, metrics, observations) and a long fact table of measures. Every step is
a DataFrame transformation planned by Catalyst; the subpackages hold

* ``functions``: column expressions (text cleaning, number and time parsing, JSON),
* ``sources``: table folders, the versioned Parquet warehouse and CSV readers/writers,
* ``operators``: key resolution, id assignment, upserts, melts, pivots and checks,
* ``plans``: end-to-end jobs that read a folder of tables and return a DataFrame,
* ``streaming``: Structured Streaming jobs over arriving results.
"""

__version__ = "0.1.0"
