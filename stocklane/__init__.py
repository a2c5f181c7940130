"""Stock, purchasing and distribution analytics for a retail chain, on Apache Spark.

* ``functions``: column expressions (parsers, month arithmetic, ratios, bands).
* ``sources``: all storage I/O.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``models``: forecasts, risk models and segmentation.
* ``incremental`` and ``streaming``: persisted tables that are updated as new rows arrive.
* ``plans``: jobs and queries, each a function of a SparkSession and a directory of raw tables.
* ``llm``: text corpus preprocessing for model training. It is optional, and nothing else depends on it.
"""

__version__ = "0.2.0"
