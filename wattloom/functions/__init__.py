"""Builders for scalar Spark SQL expressions.

Every function takes and returns SQL expression strings, for use with ``selectExpr`` or ``pyspark.sql.functions.expr``.
The feature table has hundreds of columns, and a string needs one JVM call per column whereas the
``Column`` API needs several per operation. Both produce the same Catalyst expressions.
"""
