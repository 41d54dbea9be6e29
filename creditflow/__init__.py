"""creditflow: a credit-application pipeline on Apache Spark.

The package labels application history, trains and gates an MLlib approval
model, turns applications into topic messages and back, scores them in batch
or as a stream, joins each decision to its application, loads the result into
a deduplicated Parquet fact table and rebuilds the reporting marts.

Layout:

* ``functions``  column expressions (labelling rule, payload codec, hashing)
* ``operators``  DataFrame -> DataFrame building blocks (joins, dedupe, marts)
* ``sources``    CSV files, topics (Kafka or a Parquet folder) and tables
* ``streaming``  Structured Streaming jobs (scorer, landing join, dedupe)
* ``plans``      ready-to-run jobs of ``(spark, data_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
