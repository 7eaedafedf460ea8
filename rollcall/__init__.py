"""rollcall: badge-scan attendance analytics on Spark DataFrames.

The package turns a raw card-reader log, a timetable and enrollment lists into
attendance ledgers, rosters, monthly sheets and operational reports.  Every
operator is a function from DataFrames to a DataFrame, so the whole school (all
teachers, classes and dates) is processed in one distributed plan.

Layout:

* ``schemas``      declared table schemas (IDs are always strings).
* ``sources``      readers and writers: tables, reader logs, snapshots, dumps, exports.
* ``functions``    column expressions (tag text, names, clocks, labels).
* ``operators``    DataFrame operators: debounce, toggle, timetable matching,
                   ledger, table changes, reports, analytics.
* ``plans``        end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
* ``streaming``    Structured Streaming forms of the live operators.
"""

__version__ = "0.1.0"
