"""Multi-channel sales consolidation on Spark.

Reads equipment orders, agency billing, mobile-wallet renewals and partner field
sales; normalises their dates, codes and tax amounts; attributes each sale to its
selling agency; and publishes one 23-column sales ledger to partitioned tables and
a search-document folder.  Every step is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst can push filters into the scans,
prune columns and choose join strategies.
"""

__version__ = "0.1.0"
