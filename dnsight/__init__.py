"""dnsight: resolver query-log analytics on Spark.

The package turns resolver (DNS) query logs plus a device register into
tables that expose unusual device behaviour: hourly activity series and
their z-scores, retry sessions, domain cleaning and vendor classes,
name resolution and geolocation of contacted addresses, and maintenance
jobs that load, de-duplicate and audit the stored tables.

Layout:

* ``functions``  -- column expressions (time zones, domains, addresses, rounding)
* ``sources``    -- table schemas, readers and writers
* ``operators``  -- DataFrame -> DataFrame analyses with parameters
* ``plans``      -- ready jobs ``(spark, data_dir) -> DataFrame`` over a data folder
* ``streaming``  -- incremental loads driven by Structured Streaming
"""

__version__ = "0.1.0"
