"""Hearthbook: home-lending analytics on Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from
them, and ``sources`` the table readers and writers. ``plans`` and ``streaming`` compose these
into jobs that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"
