"""Row-level and aggregate expression builders.

These functions take and return Spark SQL strings, so a projection over dozens of columns needs one
JVM call instead of several hundred, and all expressions run in Spark's generated code.
"""
