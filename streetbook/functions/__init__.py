"""Row-level transformations as Spark SQL expressions.

Each function takes SQL expressions, usually column names, and returns a SQL expression. Pass the result to
``selectExpr`` or ``where``, or wrap it in ``pyspark.sql.functions.expr`` for a Column. Only built-in functions
are used, so each expression runs in the JVM and is sent there in a single call, regardless of its size.
"""
