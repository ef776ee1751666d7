"""Export of the employee master with column-level encryption of PII."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, translate

from planremit.folders import get_job_output_dir
from planremit.functions.crypto import Cipher
from planremit.sinks.encrypted import decrypt_columns, encrypt_columns
from planremit.sinks.parquet import write_table
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY, MASTER

PII_COLUMNS = (
    "ssn",
    "last_name",
    "first_name",
    "middle_name",
    "addr1",
    "addr2",
    "birth_date",
)


def encrypt_master(master: DataFrame, cipher: Cipher) -> DataFrame:
    """Encrypt the master's PII columns, leaving join keys and codes in plaintext."""
    return encrypt_columns(master, PII_COLUMNS, "mst_id", cipher)


def decrypt_master(encrypted_master: DataFrame, cipher: Cipher) -> DataFrame:
    """Restore the original master from `encrypt_master` output. Reading with a wrong key fails."""
    return decrypt_columns(
        encrypted_master, MASTER.types(*PII_COLUMNS), "mst_id", cipher
    )


def protected_master_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the master with PII columns encrypted; return them decrypted to verify the round trip."""
    cipher = Cipher.from_settings(spark, trial=not output_dir)
    job_dir = get_job_output_dir(spark, output_dir, "protected_master_export")
    master = Payroll(spark, data_dir).master()
    # Encryption costs far more than a shuffle, so repartition first if there are few input files.
    if len(master.inputFiles()) < (
        parallelism := spark.sparkContext.defaultParallelism
    ):
        master = master.repartition(parallelism, "mst_id")
    encrypted_master = write_table(encrypt_master(master, cipher), f"{job_dir}/master")
    # Strip the line breaks that Spark inserts into long base64 strings.
    ssn_ciphertext = translate(base64("ssn"), "\r\n", "")
    decrypted_master = decrypt_master(
        encrypted_master.withColumn("ssn_cipher", ssn_ciphertext), cipher
    )
    return decrypted_master.select("mst_id", *EMPLOYEE_KEY, *PII_COLUMNS, "ssn_cipher")
