"""Named queries: functions that take a session and a folder of Parquet tables and return a DataFrame.

They apply the same operators as the jobs in ``millrace.jobs``, which read and write text files.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as an independent test oracle.
"""
