"""marketlens: marketplace analytics as Spark DataFrame jobs.

The package loads and cleans the order, customer, seller, product, payment,
review and location tables of a two-sided online marketplace and offers
DataFrame operators for customer segmentation, fulfilment, catalog, review,
revenue and payment analysis.  Every operator takes DataFrames and returns a
lazy DataFrame, so Catalyst plans the whole job and the work runs on the
executors.

Layout:

- ``sources``    declared schemas, table loading, raw-file ingest and
                 versioned, atomically committed table folders
- ``functions``  column expressions shared by the operators
- ``operators``  cleaning steps and the analyses, grouped by subject
- ``plans``      jobs of (spark, folder) that load tables and run an operator,
                 and the end-to-end report run
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
