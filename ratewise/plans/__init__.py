"""End-to-end jobs over a folder of Parquet tables.

Functions take ``(spark, data_dir)`` (plus keyword parameters) and return a
lazy DataFrame; jobs that must write results take an output folder.
"""
