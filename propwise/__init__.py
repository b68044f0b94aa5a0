"""propwise: customer-propensity analytics on monthly bank snapshots, as Spark jobs.

The library cleans monthly account profiles and product-holding logs, builds
point-in-time features at a cutoff month, assembles rebalanced training and
scoring tables, and trains cross-validated boosted-tree models that give each
customer a purchase score.  Every step is a DataFrame (or MLlib) job, so the
work is partitioned and shuffled by Spark and grows with the cluster.

Sub-packages:

* ``sources``   -- declared schemas, table readers, CSV and Parquet sinks.
* ``functions`` -- column expressions (whitespace, numbers, months, recency).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
