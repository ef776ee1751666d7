"""Shared fixtures, including a session-scoped SparkSession and adversarial test tables."""

from __future__ import annotations

import base64
import secrets
from contextlib import ExitStack

import pytest

from planremit import build_session
from tests.hostile import generate_adversarial_tables
from tests.support import changed_settings, treated_as_huge, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes timestamps that are not read as wall-clock time.
            "spark.sql.session.timeZone": "America/Denver",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def encryption_key(monkeypatch):
    """Generate a per-test encryption key and set it in the environment, as a deployment would."""
    key = secrets.token_bytes(32)
    monkeypatch.setenv("PLANREMIT_ENCRYPTION_SECRET", base64.b64encode(key).decode())
    return key


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def tiny_slices(spark):
    with treated_as_huge(spark):
        yield
