"""Keyed hashing (HMAC) using Spark's built-in functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, text: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `text`.

    The key is passed as a scalar subquery rather than a literal, so it does not leak into
    `explain()` output or the event log.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret

    def build_padded_key(pad: int) -> Column:
        block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return spark.createDataFrame([(block,)], "block binary").scalar()

    inner_hash = sha2(concat(build_padded_key(_INNER_PAD), text.cast("binary")), 256)
    return sha2(concat(build_padded_key(_OUTER_PAD), unhex(inner_hash)), 256)
