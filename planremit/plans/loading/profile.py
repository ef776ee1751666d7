"""Column-level data profiling for the payroll sources."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, length, lit, trim, when

from planremit.sources.payroll import Payroll
from planremit.sources.schemas import DEDUCTIONS, HISTORY, MASTER


def _count_values(df: DataFrame, col_names: list[str], dtype: str) -> DataFrame:
    """Unpivot columns of the same type and count the `rows` per column and distinct value."""
    stack_args = ", ".join(
        f"{df.columns.index(name)}, CAST(`{name}` AS {dtype})" for name in col_names
    )
    return (
        df.selectExpr(f"stack({len(col_names)}, {stack_args}) AS (position, value)")
        .groupBy("position", "value")
        .agg(count("*").alias("rows"))
        .select(
            "position",
            "rows",
            col("value").isNull().alias("is_null"),
            (col("value") if dtype == "string" else lit(None).cast("string")).alias(
                "text"
            ),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get counts of blank and padded values and a maximum length. Columns of the
    same type are counted together, so values keep their compact representation and partial
    aggregation reduces a frequent value to one row per task before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type["bigint" if dtype == "int" else dtype].append(name)
    value_counts = [
        _count_values(df, col_names, dtype)
        for dtype, col_names in columns_by_type.items()
    ]
    # Add a zero-count row per column so an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = zero_counts.selectExpr("int(id)", "0L", "true", "string(NULL)")

    text, frequency = col("text"), col("rows")
    is_blank = trim(text) == ""
    column_name = get(lit(df.columns), "position")
    is_string = column_name.isin(columns_by_type.get("string", []))
    return (
        reduce(DataFrame.union, [*value_counts, zero_counts])
        .groupBy("position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(col("is_null"), frequency)).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.sum(when(is_blank, frequency).otherwise(0)).alias("blank"),
            F.sum(when(~is_blank & (trim(text) != text), frequency).otherwise(0)).alias(
                "padded"
            ),
            F.max(length(text)).alias("max_length"),
        )
        .select(
            column_name.alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            when(is_string, col("blank")).alias("blank_count"),
            when(is_string, col("padded")).alias("padded_count"),
            "max_length",
        )
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the master, pay history and deductions tables."""
    payroll = Payroll(spark, data_dir)
    profiles = [
        profile_columns(payroll.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (MASTER, HISTORY, DEDUCTIONS)
    ]
    return reduce(DataFrame.union, profiles)
