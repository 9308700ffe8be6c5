"""Ready-made results over a source location, the whole job and the report sink.

Functions take ``(spark, source)`` where ``source`` is a Parquet folder path
(one ``<table>.parquet`` dataset per table) or a SourceLocation naming a catalog
namespace, and return lazy DataFrames.
"""
