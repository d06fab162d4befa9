"""Sentence-level sentiment analytics for short social posts, on Apache Spark.

``functions``  column expressions: text, time, the line format, search predicates
``operators``  DataFrame transformations shared by batch and streaming jobs
``sources``    input definitions, the keyed store, the graph store and exports
``streaming``  the producer, the consumer and the live views
``learning``   models trained on posts and manual ratings
``plans``      end-to-end jobs with the signature ``job(spark, data_dir)``
"""

__version__ = "0.1.0"
