"""Authenticated encryption of column values with AES-GCM."""

from __future__ import annotations

import base64
import logging
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aes_decrypt, aes_encrypt, lit

from planremit.config import get_required_setting, get_setting

log = logging.getLogger(__name__)

# Base64-encoded key of 16, 24 or 32 bytes. "secret" in the name makes Spark redact it in logs.
KEY_SETTING = "encryption.secret"


class Cipher:
    """Encrypts each value with a fresh random nonce, so equal values yield different ciphertexts.

    Each value is bound to a `context` string, such as its row and column, as additional
    authenticated data (AAD). Decryption fails on a wrong key, tampered bytes or a context mismatch.
    """

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if len(key) not in (16, 24, 32):
            raise ValueError(f"an AES key has 16, 24 or 32 bytes, not {len(key)}")
        # Use a scalar subquery: a literal would leak the key into query plans and event logs.
        self._key = spark.createDataFrame(pa.table({"key": [key]})).scalar()

    @classmethod
    def from_settings(cls, spark: SparkSession, *, trial: bool = False) -> Cipher:
        """Use the configured key. Only disposable trial runs may fall back to an ephemeral key."""
        if trial and not get_setting(spark, KEY_SETTING):
            log.info(
                "no key is configured; this trial's output is unreadable once it ends"
            )
            return cls(spark, secrets.token_bytes(32))
        return cls(
            spark,
            base64.b64decode(get_required_setting(spark, KEY_SETTING), validate=True),
        )

    def encrypt(self, value: Column, context: Column) -> Column:
        """Encrypt a string or binary column, preserving nulls."""
        return aes_encrypt(value, self._key, lit("GCM"), aad=context)

    def decrypt(self, ciphertext: Column, context: Column) -> Column:
        """Decrypt a column to plaintext bytes, preserving nulls."""
        return aes_decrypt(ciphertext, self._key, lit("GCM"), aad=context)
