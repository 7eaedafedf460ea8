"""End-to-end jobs.  Each takes ``(spark, root)`` -- ``root`` is the folder
holding the tables as ``<name>.parquet`` -- plus keyword parameters, and returns
a DataFrame.  Jobs with side effects write under the session's shared
checkpoint folder (see ``rollcall.workspace``)."""
