"""Identity resolution: link each person's employee records and detect shared or mistyped SSNs.

The provider keeps one account per SSN. A shared SSN combines different people's funds, and
a mistyped SSN splits one person's account in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from planremit.functions.dates import valid_date_or_null
from planremit.functions.employee import (
    SSN_DIGITS,
    normalize_name,
    zero_pad_ssn,
    normalized_ssn,
)
from planremit.functions.measures import check_hours, total
from planremit.operators.components import connected_components
from planremit.operators.lineage import materialize
from planremit.operators.skew import salted_join, get_salt_count
from planremit.sources.payroll import Payroll
from planremit.sources.schemas import EMPLOYEE_KEY

NAME_AND_BIRTH_KEY = ["birth_date", "first_name", "last_name"]


def _normalize_identities(master: DataFrame) -> DataFrame:
    """Normalize each record's SSN, birth date and name for matching; invalid values become null."""
    return master.select(
        "mst_id",
        *EMPLOYEE_KEY,
        normalized_ssn().alias("ssn"),
        valid_date_or_null("birth_date").alias("birth_date"),
        normalize_name("first_name").alias("first_name"),
        normalize_name("last_name").alias("last_name"),
    )


def find_shared_ssns(master: DataFrame) -> DataFrame:
    """Find SSNs whose records differ in birth date or first name.

    Last names are not compared because they can legitimately change.
    """
    return (
        _normalize_identities(master)
        .filter(col("ssn").isNotNull())
        .groupBy("ssn")
        .agg(
            count("*").alias("record_count"),
            count_distinct("company_no").alias("company_count"),
            count_distinct("birth_date").alias("birth_dates"),
            count_distinct("first_name").alias("first_names"),
            F.min("mst_id").alias("first_mst_id"),
            F.max("mst_id").alias("last_mst_id"),
        )
        .filter((col("birth_dates") > 1) | (col("first_names") > 1))
        .withColumn("ssn", zero_pad_ssn(col("ssn")))
    )


def _find_ssns_one_digit_apart(records: DataFrame) -> DataFrame:
    """Find pairs `ssn` < `other_ssn` that share a birth date and differ only at `digit_position`.

    Two such SSNs are equal once that digit is zeroed out, so the zeroed value is used as a
    blocking key. Each group is aggregated to a 10-bit mask of the digits seen at that position,
    regardless of how many records share the birth date.
    """
    place_values = lit([10**power for power in reversed(range(SSN_DIGITS))])
    group_ssns = expr(
        "transform(filter(sequence(0, 9), d -> getbit(digits, d) = 1), d -> blanked + d * place)"
    )
    return (
        records.select(
            "birth_date", "ssn", posexplode(place_values).alias("index", "place")
        )
        .withColumn("digit", expr("int(ssn div place % 10)"))
        .withColumn("blanked", col("ssn") - col("digit") * col("place"))
        .groupBy("birth_date", "index", "place", "blanked")
        .agg(expr("bit_or(shiftleft(1, digit))").alias("digits"))
        .filter(bit_count("digits") > 1)
        .withColumn("ssn", explode(group_ssns))
        .withColumn("other_ssn", explode(group_ssns))
        .filter(col("ssn") < col("other_ssn"))
        .select(
            "birth_date", "ssn", "other_ssn", (col("index") + 1).alias("digit_position")
        )
    )


def find_mistyped_ssns(master: DataFrame) -> DataFrame:
    """Find record pairs with the same valid birth date whose SSNs differ in exactly one digit."""
    join_keys = ["birth_date", "ssn"]
    records = (
        _normalize_identities(master)
        .dropna(subset=join_keys)
        .select("mst_id", "ssn", *NAME_AND_BIRTH_KEY)
    )
    salt_count = get_salt_count(records, join_keys)
    candidates = salted_join(
        records, _find_ssns_one_digit_apart(records), join_keys, slices=salt_count
    ).select(
        "birth_date",
        col("other_ssn").alias("ssn"),
        "digit_position",
        struct("mst_id", "first_name", "last_name").alias("other"),
    )
    same_name = expr("first_name = other.first_name AND last_name = other.last_name")
    return salted_join(records, candidates, join_keys, slices=salt_count).select(
        least("mst_id", "other.mst_id").alias("mst_id_a"),
        greatest("mst_id", "other.mst_id").alias("mst_id_b"),
        "digit_position",
        coalesce(same_name, lit(False)).alias("same_name"),
    )


def link_records(master: DataFrame) -> DataFrame:
    """Assign each record a `person_id`: the smallest `mst_id` in its connected component.

    Records are linked if they match on SSN, or on birth date and full name. Records sharing an
    SSN are first collapsed to their smallest `mst_id`, the `anchor`. Connected components then
    runs only on the few names that span multiple anchors, each of which forms a star graph.
    """
    records = _normalize_identities(master)
    ssn_anchors = (
        records.dropna(subset="ssn")
        .groupBy("ssn")
        .agg(F.min("mst_id").alias("anchor"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    anchored_records = materialize(
        salted_join(records, ssn_anchors, ["ssn"], "left", spread_by=["mst_id"]).select(
            "mst_id",
            *EMPLOYEE_KEY,
            *NAME_AND_BIRTH_KEY,
            coalesce("anchor", "mst_id").alias("anchor"),
        ),
        "anchored-records",
    )
    matchable_records = anchored_records.dropna(subset=NAME_AND_BIRTH_KEY)
    multi_anchor_names = (
        matchable_records.groupBy(*NAME_AND_BIRTH_KEY)
        .agg(
            F.min("anchor").alias("first_anchor"), F.max("anchor").alias("last_anchor")
        )
        .filter(col("first_anchor") < col("last_anchor"))
    )
    edges = salted_join(
        matchable_records, multi_anchor_names, NAME_AND_BIRTH_KEY, spread_by=["mst_id"]
    )
    components = connected_components(edges.select("anchor", "first_anchor"))
    components = components.withColumnRenamed("node", "anchor")
    return salted_join(
        anchored_records, components, ["anchor"], "left", spread_by=["mst_id"]
    ).select("mst_id", *EMPLOYEE_KEY, coalesce("root", "anchor").alias("person_id"))


def compute_person_service_hours(master: DataFrame, history: DataFrame) -> DataFrame:
    """Return each record's `person_id` with that person's record count and total hours.

    If several of a person's records share an employee key, its hours are counted only once.
    """
    linked_records = materialize(link_records(master), "people")
    hours = history.groupBy(*EMPLOYEE_KEY).agg(total(check_hours()).alias("hours"))
    employments = linked_records.groupBy("person_id", *EMPLOYEE_KEY).count()
    person_totals = (
        salted_join(
            employments,
            hours,
            EMPLOYEE_KEY,
            "left",
            slices=get_salt_count(linked_records, EMPLOYEE_KEY),
        )
        .groupBy("person_id")
        .agg(F.sum("count").alias("record_count"), total("hours").alias("person_hours"))
    )
    return salted_join(
        linked_records, person_totals, ["person_id"], spread_by=["mst_id"]
    ).select("mst_id", "person_id", "record_count", "person_hours")


def ssn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SSNs shared by records of different people."""
    return find_shared_ssns(Payroll(spark, data_dir).master())


def ssn_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs that likely belong to the same person but have a mistyped SSN."""
    return find_mistyped_ssns(Payroll(spark, data_dir).master())


def person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person's records across transfers, rehires and name changes, and sum their hours."""
    payroll = Payroll(spark, data_dir)
    return compute_person_service_hours(payroll.master(), payroll.history())
