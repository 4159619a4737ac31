"""ledgerlake: batch lakehouse jobs for insurance and equity-trading feeds on Apache Spark.

The package lands raw policy, claim and trade feeds (Bronze), cleans them (Silver),
summarises them (Gold), builds a reporting layer of staging views and marts, and
guards publication with configurable data-quality rules. Every job is a composition
of DataFrame operations, so Catalyst plans it and the cluster runs it; no job moves
table data through the Spark driver.

Subpackages:

* ``functions``  column expressions (parsing, normalising, rounding, exact sums)
* ``sources``    feed schemas, feed readers, CSV files, the versioned table store, exports
* ``operators``  reusable relational building blocks (latest-version dedup, quality checks,
                 model tests, profiles)
* ``plans``      the Bronze, Silver, Gold and reporting jobs and whole-pipeline runs
* ``streaming``  incremental versions of ingest, cleaning, P&L and policy merge
"""

__version__ = "0.1.0"
