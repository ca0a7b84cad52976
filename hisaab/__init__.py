"""hisaab: household-finance analytics on Apache Spark.

Cleans ledger, budget, shared-expense and form tables for many households at
once, reports totals and category breakdowns per April-March fiscal year,
extracts trades and holdings from ledger notes, turns market feeds into
lookups and gap-free daily price series, and keeps totals current with
Structured Streaming.

Layout:

* ``functions``  Column expressions (parsers, calendars, money formats, tags).
* ``sources``    Declared table schemas, readers and writers.
* ``operators``  ``DataFrame -> DataFrame`` transforms, one module per domain.
* ``plans``      Named reports over a table folder: ``(spark, root) -> DataFrame``.
* ``streaming``  Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
