"""casetrail: workflow-history analytics on Spark.

A case-management system records every step taken on a case. casetrail
condenses those steps into one row per calendar month and workflow (the
*extract*), cleans the rows for spreadsheet export, and upserts them into a
long-lived *history* in which fresh rows win. Every operator is a function
from DataFrames to a DataFrame built from Spark SQL built-ins, so Catalyst
plans the scans, joins, shuffles and aggregations.

Packages:

* ``casetrail.functions`` - column expressions (code matching, text and
  timestamp cleaning, legacy text parsing).
* ``casetrail.operators`` - DataFrame operators (scoping, workflow summary,
  cleaning, upsert, data-quality and reporting queries, estimates, models).
* ``casetrail.sources`` - reading and writing tables, CSV files, JDBC slices
  and history snapshots.
* ``casetrail.plans`` - the scheduled jobs that chain the operators, and one
  entry point per named query taking ``(spark, tables_dir)``.
* ``casetrail.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
