"""Row-level expressions, all evaluated in the JVM except the tail probabilities.

The builders take and return SQL strings for `selectExpr` and `expr`. Most are applied to about
twenty columns, and SQL strings need one Py4J call where a tree of `Column` objects needs thousands.
"""
