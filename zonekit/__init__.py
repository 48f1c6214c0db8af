"""zonekit: zonal building statistics and cache-run analytics on Spark.

The package answers latitude/longitude box questions over a table of building
detections (counts, area statistics, density, density comparisons and
confidence histograms), answers whole tables or streams of such requests while
reusing stored answers that are still fresh, and summarises the request logs
of load runs (hit rate, throughput, latency percentiles, evictions, cache
efficiency).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; the caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"
