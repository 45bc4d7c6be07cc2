"""Spark SQL expression builders for row-level transformations.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``,
``where`` or ``with_sql_columns``. Only built-in functions are used, so evaluation stays in the JVM.
"""
