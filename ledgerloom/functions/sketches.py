"""Approximate distinct counts."""

# 2^15 registers take 32 KB and give a standard error of about 0.6%.
_REGISTER_BITS = 15


def distinct_sketch(expr: str) -> str:
    """Aggregate non-null values into a HyperLogLog sketch. The prefix prevents empty strings from being skipped."""
    return f"hll_sketch_agg('=' || {expr}, {_REGISTER_BITS})"


def distinct_estimate(expr: str) -> str:
    return f"hll_sketch_estimate({distinct_sketch(expr)})"
