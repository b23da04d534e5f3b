"""Supply-chain event warehouse on Spark.

Master data becomes six dimensions, a JSON Lines feed becomes an append-only
event log, the log is unpacked into seventeen typed staging tables, and nine
reporting marts are rebuilt from staging and dimensions. Every step is a
DataFrame transformation; the jobs in :mod:`chainyard.plans` add the writes.
"""

from chainyard.session import configure_session, scratch_root

__all__ = ["configure_session", "scratch_root"]
