"""Analytics jobs on Spark for purchases, movies, job postings and text.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions and SQL functions), ``operators`` (reusable DataFrame
operators), ``plans`` (the queries), ``streaming`` (checkpointed streaming
jobs).  ``session.build_session`` creates a session with the defaults the
jobs are tuned for.
"""
