"""A filter of bounded size that spares a join most of the rows without a partner."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_BITS = 26  # eight megabytes, whatever the size of the data


def likely_in(rows: DataFrame, listed: DataFrame, *key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``listed``, and a few others that a join removes; no row with a partner is lost.

    Each key sets one bit, and the bits are broadcast. Keys are never null. ``listed`` is counted first, so it should be a stored
    table. With far more keys than bits the filter lets most rows through.
    """
    bits = min(_MOST_BITS, max(15, math.ceil(math.log2(listed.count() + 1)) + 5))
    place = F.pmod(F.xxhash64(*key), F.lit(1 << bits))
    maps = listed.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_bucket").where(is_set).select(*rows.columns)
