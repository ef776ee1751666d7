"""End-to-end tests for the weekly transmission, from report generation to inbox delivery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from planremit.config import MissingSettingError
from planremit.functions.crypto import Cipher
from planremit.plans.delivery import transmission
from planremit.plans.delivery.transmission import TransmissionError, weekly_transmission
from planremit.plans.reports.layout import HEADINGS
from planremit.sinks import csv as csv_sink
from planremit.sinks.encrypted import decrypt_files
from tests.support import read_data_files, collect_sorted

ONE_WEEK = [date(2021, 8, 16)]


def read_status_note(output_dir, period_end=20210814, inbox="incoming") -> dict:
    path = Path(
        output_dir, "weekly_transmission", "status", inbox, f"{period_end}.json"
    )
    return json.loads(path.read_text())


def list_deliveries(output_dir, inbox="incoming") -> list[str]:
    return sorted(
        path.name for path in Path(output_dir, "weekly_transmission").glob(f"{inbox}/*")
    )


def read_decrypted_parts(spark, output_dir, key, label="20210814.csv") -> list[bytes]:
    inbox = f"{output_dir}/weekly_transmission/incoming"
    encrypted_df = spark.read.parquet(f"{inbox}/771202_20210814.csv.aes")
    return sorted(
        row.content
        for row in decrypt_files(encrypted_df, label, Cipher(spark, key)).collect()
    )


def test_inbox_contains_only_ciphertext_that_decrypts_to_original_file(
    spark, hostile_dir, output_dir, encryption_key
):
    weekly_transmission(spark, hostile_dir, output_dir=output_dir)
    first_status = read_status_note(output_dir, 20210807)
    last_status = read_status_note(output_dir)

    assert list_deliveries(output_dir) == [
        "771202_20210807.csv.aes",
        "771202_20210814.csv.aes",
    ]
    plaintext_paths = [
        path
        for path, content in read_data_files(output_dir).items()
        if b"INGWIN8" in content
    ]
    assert all(
        path.startswith(last_status["working_folder"]) for path in plaintext_paths
    )
    plaintext_parts = sorted(
        read_data_files(f"{last_status['working_folder']}/20210814.csv").values()
    )
    assert (
        b"INGWIN8" in plaintext_parts[0]
        and read_decrypted_parts(spark, output_dir, encryption_key) == plaintext_parts
    )

    assert not Path(first_status["working_folder"]).exists()
    assert (
        last_status["report_name"] == "20210814.csv"
        and last_status["elapsed_seconds"] > 0
    )
    assert last_status["stages"] == dict.fromkeys(
        ["build", "encrypt", "deliver", "clean_up"], "done"
    )


def test_empty_week_delivers_header_authenticated_with_file_name(
    spark, empty_dir, output_dir, encryption_key
):
    weekly_transmission(spark, empty_dir, run_dates=ONE_WEEK, output_dir=output_dir)
    header = ",".join(HEADINGS.values()).encode() + b"\n"
    assert read_decrypted_parts(spark, output_dir, encryption_key) == [header]
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        read_decrypted_parts(spark, output_dir, encryption_key, label="20210807.csv")


@pytest.mark.usefixtures("encryption_key")
def test_failure_skips_later_stages_and_retries_are_idempotent(
    spark, hostile_dir, output_dir
):
    def run_transmission():
        return weekly_transmission(
            spark, hostile_dir, run_dates=ONE_WEEK, output_dir=output_dir
        )

    def raise_disk_full(*_):
        raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        TransmissionError, match="encrypt"
    ):
        patch.setattr(transmission, "encrypt_files", raise_disk_full)
        run_transmission()
    outcomes = list(read_status_note(output_dir)["stages"].values())
    assert outcomes == ["done", "failed: OSError", "not run", "not run"]
    assert list_deliveries(output_dir) == []

    assert collect_sorted(run_transmission()) == collect_sorted(run_transmission())
    assert list_deliveries(output_dir) == ["771202_20210814.csv.aes"]


@pytest.mark.usefixtures("encryption_key")
def test_test_mode_uses_the_test_inbox(spark, empty_dir, output_dir):
    receipts_df = weekly_transmission(
        spark, empty_dir, run_dates=ONE_WEEK, output_dir=output_dir, test_mode=True
    )
    assert collect_sorted(receipts_df, "delivered_name") == [
        ("testin/771202_20210814.csv.aes",)
    ]
    assert (
        list_deliveries(output_dir) == []
        and len(list_deliveries(output_dir, "testin")) == 1
    )


def test_missing_key_fails_encrypt_stage_and_records_status(
    spark, empty_dir, output_dir
):
    with pytest.raises(TransmissionError, match="encrypt") as exc_info:
        weekly_transmission(spark, empty_dir, run_dates=ONE_WEEK, output_dir=output_dir)
    cause = exc_info.value.__cause__
    assert isinstance(
        cause, MissingSettingError
    ) and "PLANREMIT_ENCRYPTION_SECRET" in str(cause)
    assert (
        read_status_note(output_dir)["stages"]["encrypt"]
        == "failed: MissingSettingError"
    )
    assert list_deliveries(output_dir) == []


@pytest.mark.usefixtures("encryption_key")
def test_status_lists_stale_working_dirs_from_previous_run(
    spark, empty_dir, output_dir
):
    for run_date in (date(2021, 8, 9), *ONE_WEEK):
        weekly_transmission(
            spark, empty_dir, run_dates=[run_date], output_dir=output_dir
        )
    first_status = read_status_note(output_dir, 20210807)
    last_status = read_status_note(output_dir)
    assert (
        first_status["stages"]["clean_up"] == "done"
        and first_status["left_behind"] == []
    )
    assert last_status["stages"]["clean_up"] == "incomplete"
    assert last_status["left_behind"] == [first_status["working_folder"]]
    working_dirs = Path(output_dir, "weekly_transmission", "working").iterdir()
    assert sorted(map(str, working_dirs)) == [
        *last_status["left_behind"],
        last_status["working_folder"],
    ]


@pytest.mark.usefixtures("encryption_key")
def test_failed_redelivery_leaves_inbox_unchanged(
    spark, empty_dir, output_dir, monkeypatch
):
    weekly_transmission(spark, empty_dir, run_dates=ONE_WEEK, output_dir=output_dir)
    inbox = f"{output_dir}/weekly_transmission/incoming"
    original_write = transmission.write_table
    delivered_files = read_data_files(inbox)

    def fail_inbox_writes(df, path, **options):
        failing_df = df.withColumn("part", raise_error("disk full").cast("string"))
        return original_write(
            failing_df if path.startswith(inbox) else df, path, **options
        )

    monkeypatch.setattr(transmission, "write_table", fail_inbox_writes)
    with pytest.raises(TransmissionError, match="deliver"):
        weekly_transmission(spark, empty_dir, run_dates=ONE_WEEK, output_dir=output_dir)
    assert delivered_files and read_data_files(inbox) == delivered_files


def test_parts_with_wide_rows_are_split_by_byte_size_before_encryption(
    spark, hostile_dir, output_dir, encryption_key, monkeypatch
):
    expected = collect_sorted(
        weekly_transmission(spark, hostile_dir, run_dates=ONE_WEEK)
    )
    monkeypatch.setattr(csv_sink, "BYTES_PER_PART", 2000)
    receipts_df = weekly_transmission(
        spark, hostile_dir, run_dates=ONE_WEEK, output_dir=output_dir
    )
    parts = read_decrypted_parts(spark, output_dir, encryption_key)
    assert (
        collect_sorted(receipts_df) == expected
        and len(parts) > 5
        and max(map(len, parts)) <= 2000
    )
