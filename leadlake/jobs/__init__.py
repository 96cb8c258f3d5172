"""Predefined jobs that run over a delivery archive.

Every job is a function ``job(spark, archive_folder)`` that returns a DataFrame. Jobs that write
data create a new lake under the cluster's shared directory and read their result back from it.
``python -m leadlake jobs`` lists them all.
"""
