"""Named queries. Each takes a SparkSession and the folder of an extract or a warehouse.

Audits, reports and models read that folder directly. Job queries run in isolation: each builds a
scratch warehouse from the folder, runs the job there and reads the result back from the stored
tables. The input folder is never modified.

``sql/`` holds a DuckDB reference query for each named query, and the tests check that they match.
"""
