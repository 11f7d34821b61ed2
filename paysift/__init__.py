"""paysift: payment-fraud data preparation on Apache Spark.

The library cleans four payment feeds (payments, account snapshots, risk
flags and late fraud reports), reduces each dimension to one row per key and
joins them into one unified row per payment.  The same cleaning and
enrichment functions serve the batch job, the incremental Structured
Streaming job, the layered Parquet tables, the quality checks and the
point-in-time training features.

Modules:

* ``paysift.functions`` - column expressions (flag repair, CSV fields, strict
  time parsing, "latest report" ordering).
* ``paysift.sources`` - readers for the feed tables and raw CSV drops.
* ``paysift.operators`` - DataFrame-to-DataFrame operators: reductions,
  enrichment joins, metrics, quality rules, features, graph and model.
* ``paysift.plans`` - jobs that read inputs, run operators and write tables.
* ``paysift.streaming`` - checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
