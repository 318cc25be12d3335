"""Column expressions: every helper takes and returns ``pyspark.sql.Column``.

They stay inside Spark's built-in expression set, so they run JVM-side within
whole-stage code generation; none of them is a Python UDF.
"""
