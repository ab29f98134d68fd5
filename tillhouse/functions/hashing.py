"""Keyed hashes, for tokens and for noise that is the same when a task is retried."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, sha2, substring, unhex

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(message: Column, secret: str) -> Column:
    """HMAC-SHA-256 (RFC 2104) in hexadecimal; null for a null message.

    The key is part of the query plan, so event logs need the same protection as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")

    def keyed(pad: int, data: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key)), data), 256)

    return keyed(_OUTER_PAD, unhex(keyed(_INNER_PAD, message.cast("binary"))))


def hash_to_unit_interval(digest: Column) -> Column:
    """A number strictly between 0 and 1, from the leading 52 bits of a hexadecimal digest."""
    return (conv(substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / 2.0**52
