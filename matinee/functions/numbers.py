"""Numeric expressions that handle null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    isnan,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

_MANTISSA_BITS = 53
_MAX_UNROLLED_LENGTH = 32


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), _to_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return when(~isnan(value), _to_column(value))


def stable_descending(value: Column | str) -> Column:
    """Sort descending, rounded to nine decimals so that summation order cannot break ties."""
    return F.round(value, 9).desc()


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Compute the dot product of two equal-length array columns in double precision.

    For short arrays of known `length`, the sum is unrolled so that Spark can use code generation.
    The higher-order function fallback is interpreted and many times slower.
    """
    if length and length <= _MAX_UNROLLED_LENGTH:
        return expr(
            " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
        )
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1).

    Unlike `rand`, the result is deterministic across task retries and repartitioning.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to an evenly distributed bucket ID from 0 to `num_buckets - 1`."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
