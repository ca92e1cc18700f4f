"""Scalar and aggregate expression helpers.

Helpers take and return Spark SQL expression strings. This keeps models readable for analysts who
know SQL, and each column takes a single JVM call regardless of nesting depth. All helpers compile
to built-in functions.
"""
