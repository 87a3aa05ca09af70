"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that publish tables write them under the session's shared work folder
(``spark.barsight.workDir`` or the checkpoint folder), each run in a fresh
sub-folder, and return what they wrote as read back from storage.
"""
