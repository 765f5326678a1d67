"""Runnable jobs. Each takes a session and the folder holding the input tables.

A job reads its tables, runs the operators of ``custseg.operators`` and,
where its work is to save something, writes it under the shared folder
(``custseg.tables.dir``, else ``spark.checkpoint.dir``) and returns what it
wrote, read back.

Some modules also carry reference SQL, written for DuckDB over views named
after the input tables; the test suite compares the jobs with it.
"""
