"""HMAC-based pseudonymization, computed in the JVM."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, sha2, translate, unhex, when

_SHA256_BLOCK_BYTES = 64
_ID_DIGITS = 32
_HEX_DIGITS = "0123456789abcdef"
_FALLBACK_DIGITS = "ghijklmnopqrstuv"


def hmac_sha256(message: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string column.

    The padded key is a query literal, so query plans and event logs are as sensitive as the key.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = sha2(concat(inner_pad, message.cast("binary")), 256)
    return sha2(concat(outer_pad, unhex(inner_hash)), 256)


def pseudonymize(value: Column, namespace: str, secret: str) -> Column:
    """Return a deterministic 128-bit id for a string that can't be computed without the secret.

    A very short value such as ``42`` can appear in its own hex digest by chance. Such a digest is
    re-encoded with a fallback alphabet, so no id contains the original value.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    digest = hmac_sha256(concat(lit(f"{namespace}:"), value), secret).substr(
        1, _ID_DIGITS
    )
    contains_value = value.rlike(r"\A\p{XDigit}+\z") & digest.contains(lower(value))
    return when(
        contains_value, translate(digest, _HEX_DIGITS, _FALLBACK_DIGITS)
    ).otherwise(digest)
