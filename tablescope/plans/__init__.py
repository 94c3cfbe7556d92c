"""Named jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one ``<table>.parquet``
per table.  Where a job's result can be stated in SQL, the module beside it keeps
that SQL as a constant so the job can be checked against an independent engine.
"""
