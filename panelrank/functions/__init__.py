"""Column expressions built as Spark SQL strings for ``selectExpr``, ``filter`` and ``expr``.

A SQL string takes one JVM call per expression, whereas ``Column`` objects take several calls
per operator. On panels with a hundred columns, this saves seconds each time a plan is built.
"""
