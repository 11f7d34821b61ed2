"""Checkpointed Structured Streaming jobs for the payment feeds.

Each feed is its own streaming query reading newly landed Parquet files
from a landing folder and writing to its own durable table:

* payments -> an append-only payment log (file sink, exactly once);
* account snapshots -> one stored version per snapshot date;
* risk flags -> a running maximum per account (streaming aggregate);
* fraud reports -> a full report log plus the latest report per payment.

The unified table is refreshed from those tables, so late reports, flags
and snapshots revise payments that arrived earlier, with no time limit.
"""
