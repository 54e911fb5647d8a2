"""Keyed hashing for pseudonymizing sensitive values."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``, or null if it is null.

    A literal key would leak into query plans and event logs, so each padded key is stored in a
    single-row DataFrame and passed to tasks as a scalar subquery.
    """
    if not secret:
        raise ValueError("tokens need a secret that is not empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    key_tables = (
        pa.table({"pad": [bytes(byte ^ pad for byte in key)]})
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_key, outer_key = (
        spark.createDataFrame(table).scalar() for table in key_tables
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
