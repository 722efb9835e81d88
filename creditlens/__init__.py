"""Credit and shopping analytics on Spark.

Reports, customer segments, message feeds, streaming running totals and keyed
upserts over a retailer's users, order lines, cash loans, page clicks and web
visits.  Every job is a function from DataFrames to DataFrames; I/O lives in
``creditlens.sources`` and ``creditlens.sinks``.
"""

from creditlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
