"""Scalar functions that take and return Spark SQL expression strings.

They compose through string formatting and can be passed to ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. All of them expand to Spark built-ins, so rows are processed entirely in the JVM.
"""
