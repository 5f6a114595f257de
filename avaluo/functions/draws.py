"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand`` and ``sample``, they are stable across repartitioning, task retries and added rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from avaluo.functions.columns import ColumnOrName, column


def md5_word(key: ColumnOrName, word_index: int = 0) -> Column:
    """Return one of the four 32-bit words of the key string's MD5, reproducible in any engine."""
    hex_digits = substring(md5(column(key).cast("string")), 8 * word_index + 1, 8)
    return conv(hex_digits, 16, 10).cast("bigint")


def hash_uniform(key: ColumnOrName) -> Column:
    """Hash the key to a uniform value in [0, 1), using the first word of its MD5 digest."""
    return md5_word(key) / 2**32


def hash_uniform_below(key: ColumnOrName, fraction: float) -> Column:
    """Check ``hash_uniform(key) < fraction``, comparing in hex to avoid parsing every digest."""
    threshold = max(math.ceil(fraction * 2**32), 0)
    # Every digest sorts below "g".
    return md5(column(key).cast("string")) < (
        f"{threshold:08x}" if threshold < 2**32 else "g"
    )


def hash_fold(key: ColumnOrName, n_folds: int) -> Column:
    """Assign the key to a fold from 0 to ``n_folds - 1``, independent of ``hash_uniform``."""
    return (md5_word(key, 3) % n_folds).cast("int")


def seeded_hash_uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a uniform value in [0, 1), independent of ``hash_uniform`` and of other seeds."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
