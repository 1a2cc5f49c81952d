"""Pseudonymization using a keyed hash (HMAC)."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# HMAC constants (RFC 2104): the SHA-256 block size and the inner and outer pad bytes (ipad, opad).
_BLOCK_BYTES = 64
_INNER_MASK, _OUTER_MASK = 0x36, 0x5C


def hmac_sha256(text: Column, secret: bytes) -> Column:
    """Return the HMAC-SHA-256 hex digest of the lowercased text, or null for null input.

    The XOR-masked key is a literal in the query plan, so plans and event logs are as sensitive
    as the secret itself.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def hash_with_key(mask: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ mask for byte in key)), message), 256)

    return hash_with_key(
        _OUTER_MASK, F.unhex(hash_with_key(_INNER_MASK, F.lower(text).cast("binary")))
    )
