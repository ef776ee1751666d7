"""Tests for the encrypted employee master export."""

import base64
import secrets

import pytest
from pyspark.sql.functions import expr

from planremit.functions.crypto import Cipher
from planremit.plans.delivery.protected_master import (
    PII_COLUMNS,
    protected_master_export,
    decrypt_master,
)
from planremit.sources.payroll import Payroll
from tests.support import collect_sorted


@pytest.fixture
def exported(spark, hostile_dir, output_dir, encryption_key):
    return protected_master_export(spark, hostile_dir, output_dir=output_dir)


@pytest.fixture
def stored(spark, exported, output_dir):
    return spark.read.parquet(f"{output_dir}/protected_master_export/master")


def test_encryption_round_trip_is_lossless(
    spark, hostile_dir, exported, stored, encryption_key
):
    master_df = Payroll(spark, hostile_dir).master()
    columns = exported.drop("ssn_cipher").columns
    assert collect_sorted(exported, *columns) == collect_sorted(master_df, *columns)
    assert collect_sorted(
        decrypt_master(stored, Cipher(spark, encryption_key))
    ) == collect_sorted(master_df)
    assert {name for name, dtype in stored.dtypes if dtype == "binary"} == set(
        PII_COLUMNS
    )


def test_identical_ssns_produce_different_ciphertexts(exported, stored):
    rows = collect_sorted(exported, "mst_id", "ssn", "ssn_cipher")
    assert all((ssn is None) == (encoded is None) for _, ssn, encoded in rows)
    ciphertexts = {
        mst_id: base64.b64decode(encoded, validate=True)
        for mst_id, _, encoded in rows
        if encoded
    }
    assert (
        len(set(ciphertexts.values()))
        == len(ciphertexts)
        > len({ssn for _, ssn, _ in rows})
    )
    assert ciphertexts == dict(
        collect_sorted(stored.dropna(subset="ssn"), "mst_id", "ssn")
    )


def test_decryption_fails_with_wrong_key(spark, stored):
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_master(stored, Cipher(spark, secrets.token_bytes(32))).collect()


@pytest.mark.parametrize(
    "column, value", [("mst_id", "mst_id + 1"), ("ssn", "last_name")]
)
def test_decryption_fails_when_ciphertext_changes_row_or_column(
    spark, stored, encryption_key, column, value
):
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_master(
            stored.withColumn(column, expr(value)), Cipher(spark, encryption_key)
        ).collect()


def test_encryption_key_is_not_exposed_in_query_plan(exported, encryption_key, capsys):
    exported.collect()
    exported.explain(extended=True)
    assert encryption_key.hex()[:16] not in capsys.readouterr().out.lower()


def test_invalid_key_length_raises(spark):
    with pytest.raises(ValueError, match="not 5"):
        Cipher(spark, bytes(5))
