"""Reports on the ingested datasets.

Functions that take ``(spark, data_dir)`` are predefined queries over the datasets in that directory.
"""
