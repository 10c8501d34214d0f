"""Customer records with PII columns encrypted at rest."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    coalesce,
    lit,
    try_aes_decrypt,
)

from stridesieve.schemas import CUSTOMERS
from stridesieve.sources.stored_table import StoredTable

PII_COLUMNS = [field.column for field in CUSTOMERS.fields if field.type == "string"]

_SCHEMA = f"{CUSTOMERS.ddl.replace(' string', ' binary')}, part int"
_PBKDF2_ITERATIONS = 200_000


class EncryptedCustomers:
    """A Parquet table in which name, email, phone, birthday and serial number are encrypted.

    Each value is encrypted with AES-256-GCM, using a fresh nonce and its column name as associated
    data. Equal values therefore have different ciphertexts, and reads fail on a wrong secret or a
    tampered value. Nulls stay null. The secret is never stored, but the derived key appears in query
    plans, so restrict access to the Spark event log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, "part")

    def write(self, customers: DataFrame, secret: str) -> None:
        """Encrypt the records and overwrite the table."""
        key = _derive_key(secret)
        encrypted_columns = {
            name: aes_encrypt(name, key, aad=lit(name)) for name in PII_COLUMNS
        }
        encrypted = customers.select(*CUSTOMERS.columns).withColumns(
            encrypted_columns | {"part": lit(0)}
        )
        self.table.finish_staged()
        self.table.commit(str(len(self.table.ledger.names())), encrypted, [0])

    def read(self, secret: str) -> DataFrame:
        """Return the decrypted records, with the hex-encoded email ciphertext as ``sealed_email``."""
        key = _derive_key(secret)
        decrypted_columns = {
            name: aes_decrypt(name, key, aad=lit(name)).cast("string")
            for name in PII_COLUMNS
        }
        stored = (
            self.table.read().drop("part").withColumn("sealed_email", F.hex("email"))
        )
        return stored.withColumns(decrypted_columns)

    def change_secret(self, old_secret: str, new_secret: str) -> None:
        """Rotate the secret by re-encrypting the table. If interrupted, retry with the same secrets."""
        self.table.finish_staged()
        if not self._is_under(new_secret):
            self.write(self.read(old_secret), new_secret)

    def _is_under(self, secret: str) -> bool:
        """Return whether ``secret`` decrypts the table. All values share a key, so one row suffices."""
        key = _derive_key(secret)
        decrypted_columns = (
            try_aes_decrypt(name, key, aad=lit(name)) for name in PII_COLUMNS
        )
        sample = self.table.read().dropna("all", subset=PII_COLUMNS).limit(1)
        return sample.filter(coalesce(*decrypted_columns).isNull()).isEmpty()


def _derive_key(secret: str) -> Column:
    if not secret:
        raise ValueError("the encrypted customers need a secret")
    return lit(
        hashlib.pbkdf2_hmac(
            "sha256", secret.encode(), b"customer fields", _PBKDF2_ITERATIONS
        )
    )
