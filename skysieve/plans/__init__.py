"""The batch jobs. Each takes a session and the folder of the tables, and returns its result.

Jobs that write take an ``output_dir``; without it they write to a new folder on the shared storage.
Beside each module, ``<module>_sql`` states its results in plain DuckDB SQL for the tests.
"""
