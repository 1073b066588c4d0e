"""cellar: a keyed-table store and call-record toolkit built on Spark DataFrames.

A keyed table is a Parquet dataset with one row per ``rowkey`` and nullable text
cells.  ``NULL`` is an absent cell and ``''`` a present empty one.  The
subpackages split the work the way a Spark job reads:

* :mod:`cellar.functions` - column expressions (keys, compact times, text
  layouts, the bundle wire format);
* :mod:`cellar.operators` - DataFrame-to-DataFrame transformations (scans,
  filters, cell-wise upserts, imports, call keying, day bundles);
* :mod:`cellar.sources` - readers and writers for keyed tables, landed text
  and JDBC;
* :mod:`cellar.plans` - whole jobs over a folder of tables, one per query;
* :mod:`cellar.streaming` - the same jobs kept current from a live feed.
"""

__version__ = "0.1.0"
