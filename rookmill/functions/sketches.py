"""Fixed-size, mergeable sketches and fingerprints."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_sketch(value: Column, relative_error: float) -> Column:
    """Aggregate the non-null values into a sketch for ``hll_sketch_estimate`` and ``hll_union``.

    Uses the smallest HyperLogLog sketch for which ``relative_error`` covers five standard errors.
    """
    lg_config_k = math.ceil(2 * math.log2(5 * 1.04 / relative_error))
    # Hash values first, because the sketch would skip empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_config_k)


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit fingerprint."""
    hashes = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *columns))) for seed in (1, 2)]
    return F.concat_ws("-", *hashes)
