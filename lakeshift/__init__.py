"""lakeshift: export warehouse tables to a data lake with Spark, and report on the exports.

Subpackages:

* ``sources``: warehouse tables by name, from files, the catalog or JDBC;
* ``sinks``: CSV, ORC and Parquet writers under Spark's save modes;
* ``plans``: checking and completing unload requests, and their lake targets;
* ``operators``: unloads, backfills, batches with a ledger, read-back, and reports over runs,
  counters, the lake listing and the source tables;
* ``streaming``: the same work on streams of requests, run events, counters and rows;
* ``functions``: column expressions shared by all of them.

``lakeshift.jobs`` wires these to a folder of stored tables.
"""

__version__ = "0.1.0"
