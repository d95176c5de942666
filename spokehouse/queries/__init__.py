"""Jobs and reports exposed as functions of ``(spark, data_dir)``, where ``data_dir`` is a folder of Parquet exports.

Jobs that write tables run against a new temporary store and return the data they wrote. The DuckDB SQL in
``sql/`` is an independent reference implementation, and the tests compare the results of the two.
"""
