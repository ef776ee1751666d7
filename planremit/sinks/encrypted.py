"""Column-level and file-level encryption."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from planremit.functions.crypto import Cipher


def _build_cell_aad(name: str, row_key: str) -> Column:
    return concat_ws("/", lit(name), row_key)


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], row_key: str, cipher: Cipher
) -> DataFrame:
    """Encrypt columns as strings, with the column name and `row_key` as associated data (AAD)."""
    return df.withColumns(
        {
            name: cipher.encrypt(
                col(name).cast("string"), _build_cell_aad(name, row_key)
            )
            for name in columns
        }
    )


def decrypt_columns(
    df: DataFrame, column_types: Mapping[str, str], row_key: str, cipher: Cipher
) -> DataFrame:
    """Decrypt `encrypt_columns` output and cast each column back to its SQL type."""
    plaintexts = {
        name: cipher.decrypt(col(name), _build_cell_aad(name, row_key))
        for name in column_types
    }
    return df.withColumns(
        {
            name: plaintexts[name].cast("string").cast(column_types[name])
            for name in column_types
        }
    )


def encrypt_files(
    spark: SparkSession, input_dir: str, label: str, cipher: Cipher
) -> DataFrame:
    """Encrypt each part file within a single task and return one `(part, ciphertext)` row per file.

    `label` is part of the AAD, so one week's file cannot be substituted for another's.
    """
    files = spark.read.format("binaryFile").load(input_dir)
    return files.select(col("_metadata.file_name").alias("part"), "content").select(
        "part",
        cipher.encrypt(col("content"), _build_cell_aad(label, "part")).alias(
            "ciphertext"
        ),
    )


def decrypt_files(encrypted_files: DataFrame, label: str, cipher: Cipher) -> DataFrame:
    """Decrypt `encrypt_files` output into `(part, content)` rows with each part's original bytes."""
    content = cipher.decrypt(col("ciphertext"), _build_cell_aad(label, "part"))
    return encrypted_files.select("part", content.alias("content"))
