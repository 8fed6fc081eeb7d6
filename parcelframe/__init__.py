"""parcelframe: property-valuation data preparation, profiling, testing and clustering on Spark.

Every operator takes and returns Spark DataFrames and is written with built-in Spark SQL
expressions and MLlib, so the same code runs on a laptop session and on a large cluster.

Subpackages:

* ``sources``    -- table readers, schema-checked ingestion, CSV snapshots, JDBC extraction.
* ``functions``  -- column-level helpers: missing-value tests, sale-date parsing, labels,
                    and the special functions that turn a test statistic into a p-value.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks: joins, missing-data reports,
                    outliers, encoders, exact distributed ranks and quantiles, splits, scalers,
                    statistical tests, distribution summaries and k-means.
* ``plans``      -- end-to-end jobs over the named tables of a dataset folder.
* ``streaming``  -- Structured Streaming jobs that keep per-parcel results up to date.
"""

__version__ = "0.1.0"
