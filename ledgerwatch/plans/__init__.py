"""End-to-end jobs. Each takes ``(spark, tables_dir)`` - a session and a folder
holding one ``<table>.parquet`` per table - and returns a DataFrame."""
