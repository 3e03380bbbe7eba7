"""Seeded hash of an id, used for reproducible train/test splits.

The hash is the first 8 hex digits of ``md5('<seed>:' || id_text)`` read as an
unsigned 32-bit integer. It depends only on the id, so the split does not
change with partitioning or row order, and rows sharing an id stay together.
A NULL id hashes the text 'null'.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(id_col: Column, seed: int) -> Column:
    """Unsigned 32-bit hash of ``id_col`` for ``seed`` as a bigint."""
    text = F.coalesce(id_col.cast("string"), F.lit("null"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_threshold(train_fraction: float) -> int:
    """Hash values below ``floor(fraction * 2^32)`` go to the train sample."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    return math.floor(train_fraction * 2**32)
