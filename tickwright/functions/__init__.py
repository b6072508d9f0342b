"""Column-expression builders shared by the jobs.

Everything here returns a :class:`pyspark.sql.Column` made of built-in Spark
functions, so it runs inside whole-stage code generation (or, for the
higher-order array functions, inside the JVM) and never calls back into Python.
"""
