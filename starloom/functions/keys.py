"""Surrogate keys and fingerprints that are deterministic across runs and machines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, sha2, substring, unhex

CONTENT_HASH_TYPE = "struct<high: bigint, low: bigint>"


def surrogate_key(source_text: Column | str) -> Column:
    """Hash a string to a surrogate key of 32 hex digits. Null input returns null.

    128 bits of SHA-256 keep the collision probability negligible even for trillions of keys; 64 bits would not.
    """
    return substring(sha2(source_text, 256), 1, 32)


def fingerprint(*values: Column | str) -> Column:
    """Compute a 32-byte hash of string or binary columns. Null and empty values hash differently."""
    digests = [coalesce(sha2(value, 256), lit("null")) for value in values]
    return unhex(sha2(concat(*digests), 256))


def content_hash(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the given columns. Much cheaper than `fingerprint`, but not cryptographic."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )
