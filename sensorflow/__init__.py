"""sensorflow: ingest and query sensor readings with Spark.

Text lines of the form ``name,value`` are validated, stamped with their arrival
millisecond, rounded to float32 and upserted into a table keyed by
``(name, time)``.  On that table the package offers counts, time-ordered series,
running levels, chart-ready downsampling and a set of operational reports.

Everything is expressed as DataFrame, Spark SQL or Structured Streaming plans;
the modules are:

``functions``   column expressions (line fields, number grammar, stamps, decimals)
``operators``   DataFrame -> DataFrame building blocks (parse, keyed view, scans, series)
``sources``     readers for tables, line files, replayed files and sockets
``streaming``   the ingest stream, restartable sinks and stateful running views
``plans``       complete jobs that read the input tables and return a result
``store``       the keyed readings table: catalog entry, base snapshot and append log
"""

__version__ = "0.1.0"
