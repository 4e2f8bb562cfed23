"""Built-in reports over a directory of retail tables.

Each report takes ``(spark, data_dir)`` and returns a DataFrame with a flat schema. Each ``*_sql``
module implements the corresponding module's reports in DuckDB SQL, and the tests compare the two.
"""
