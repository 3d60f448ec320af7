"""Runnable jobs: each reads a folder of tables and returns its result DataFrame.

``reports`` holds the read-only queries over the source and the archive,
``refresh`` the jobs that write the archive, the marts and the serving
tables, and ``streams`` the continuous versions fed by a stream of source rows.
"""
