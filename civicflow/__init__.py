"""civicflow: a Spark-native pipeline for municipal service requests.

Incoming JSON documents of many shapes are keyed, merged field by field into a
document store, harmonised into a flat RAW zone, cleaned into a fact table and
rolled up into resolution and monthly aggregates. Every step is a
``DataFrame -> DataFrame`` function; input and output paths are arguments.
"""

__version__ = "0.1.0"
