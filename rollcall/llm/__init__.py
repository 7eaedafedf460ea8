"""Operators that prepare text and vectors for training language models.

Each module holds one operator as a function of DataFrames, and the job that
applies it to a stored table, a function of ``(spark, root)``.  Texts are read
once per pass in Arrow batches and handled as byte arrays, so the work of a task
follows the bytes it reads; everything that meets across documents goes through
Spark's joins and aggregates.
"""
