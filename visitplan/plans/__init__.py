"""Named queries over a directory of input tables.

Every public function in the topic modules takes ``(spark, data_dir)`` and returns a DataFrame.
Where a query can be expressed in plain SQL, an adjacent constant holds an independent DuckDB
reference implementation; the tests compare the two results.
"""
