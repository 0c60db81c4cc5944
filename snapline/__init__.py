"""snapline: versioned dimensional data on Spark.

Planners deliver repeated full snapshots of a competition schedule. snapline
validates each delivery, keeps a hierarchy of slowly changing dimensions in
step with it, versions the session facts (validity intervals, in-place upserts
with a change log, or scenario bridges that share unchanged details) and
answers current-state, point-in-time, diff and rollup questions over them.

Every job is a Spark DataFrame plan; the package layout is

- ``sources``   declared schemas, readers, sinks and the on-disk warehouse layout
- ``functions`` column expressions (hashes, text rendering, change maps)
- ``operators`` generic DataFrame operators (dimension sync, SCD2 merge, ...)
- ``plans``     the schedule warehouse assembled from those operators
- ``streaming`` the file-stream loader
"""

__version__ = "0.1.0"
