"""Jobs: each reads the tables it needs from a folder of Parquet tables and
returns its result as a DataFrame. Jobs that must leave a table behind write
it under the session's shared work folder and return it read back."""
