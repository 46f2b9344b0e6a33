"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that publish results write them into a fresh run folder below the
shared folder (see ``ehrflow.session``) and return the written table.
"""
