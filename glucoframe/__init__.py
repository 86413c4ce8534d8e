"""glucoframe: a Spark-native toolkit for training and evaluating binary health-survey classifiers.

The library is a set of DataFrame operators. Each takes DataFrames (or a folder of Parquet
tables) and returns DataFrames, fitted MLlib models or small aggregate records. Nothing in it
creates or stops a SparkSession; the caller owns the session and its settings.

Subpackages:

* ``sources``   -- declared table schemas, raw CSV-line parsing, stored splits and metric tables
* ``functions`` -- column expressions shared by every job (validity, site keys, split buckets)
* ``operators`` -- reusable DataFrame operators (current rows, profiling, evaluation, models)
* ``plans``     -- end-to-end jobs over a folder of survey tables, one function per report
* ``streaming`` -- Structured Streaming forms of ingestion, dedupe, upsert and monitoring

``python -m glucoframe <job> <tables_dir>`` runs any job from the command line.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
