"""tickwright: consolidate, clean and profile daily stock quotes with PySpark.

The package turns an archive of exchange bulletins (fixed-layout text files and
CSV exports with varying dialects) into one typed quote table, and computes the
closing-price statistics, distributions, rankings and data-quality reports that
an analyst reads from it. Every job is a DataFrame transformation: the work runs
on Spark executors and only file metadata ever reaches the driver.

Sub-packages:

* ``functions``  column-expression builders (dates, numbers, text, headers, paths)
* ``sources``    readers and writers (input tables, archive listing, CSV export)
* ``operators``  DataFrame -> DataFrame building blocks (extraction, cleaning,
                 statistics, distributions, quality reports, sketches)
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  Structured Streaming and incremental variants of the jobs
* ``jobs``       one function per named job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
