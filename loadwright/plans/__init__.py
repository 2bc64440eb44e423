"""Jobs and reports over the flow tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (``web_requests.parquet``, ...).
"""
