"""Deployment settings, such as credentials, that are never hard-coded."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class MissingSettingError(LookupError):
    """Raised when a required setting is in neither the Spark config nor the environment."""


def _setting_keys(name: str) -> tuple[str, str]:
    return f"spark.planremit.{name}", "PLANREMIT_" + name.upper().replace(".", "_")


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Read setting `a.b` from Spark config `spark.planremit.a.b`, else env var `PLANREMIT_A_B`."""
    conf_key, env_var = _setting_keys(name)
    return spark.conf.get(conf_key, None) or os.environ.get(env_var) or None


def get_required_setting(spark: SparkSession, name: str) -> str:
    """Like `get_setting`, but raise `MissingSettingError` if the setting is missing."""
    if value := get_setting(spark, name):
        return value
    conf_key, env_var = _setting_keys(name)
    raise MissingSettingError(f"set {conf_key} or the environment variable {env_var}")
