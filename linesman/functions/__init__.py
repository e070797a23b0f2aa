"""Column-level helpers built only from ``pyspark.sql.functions``.

All of them stay inside the JVM and whole-stage code generation.
"""
