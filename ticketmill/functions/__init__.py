"""Row-level rules, written as Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string for `selectExpr`, `where` or `expr`.
They use built-in functions only, never raise on bad data and don't depend on the session time zone.
"""
