"""Named jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding the stored tables as
``<table>.parquet``. Jobs that also write tables, checkpoints or models put
them under the shared folder of the session (``spark.checkpoint.dir``).
"""
