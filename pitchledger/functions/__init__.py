"""Reusable column expressions, written as Spark SQL strings.

A SQL expression is sent to the JVM in one Py4J call, while the equivalent ``Column`` tree takes several calls per
operator. For wide aggregations and validation rules, this saves seconds of planning time.
"""
