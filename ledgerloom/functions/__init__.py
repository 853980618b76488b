"""Column logic built as Spark SQL expression strings.

A SQL string takes one JVM call, whereas the same expression built from Column objects takes dozens. This keeps
planning fast for wide models, which matters in streaming jobs that replan them for every micro-batch.
"""
