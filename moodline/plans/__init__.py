"""Whole jobs over a folder of tables.

Each public function takes a session and the folder holding the tables
(``<name>.parquet``), plus optional parameters, and returns a DataFrame.
"""
