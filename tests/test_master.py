"""Tests for change log merges and record linkage. All personal data is synthetic."""

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from planremit.catalog import result_sql
from planremit.operators import components
from planremit.operators.components import connected_components
from planremit.plans.master.history import (
    demographic_change_feed,
    employee_master_history,
)
from planremit.plans.master.identity import person_linkage
from planremit.plans.master.merge import StoredMaster, employee_master_merge
from planremit.sources.payroll import Payroll
from tests.support import (
    assert_matches_sql,
    make_change,
    check,
    record,
    collect_sorted,
    write_tables,
)


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, hostile_dir, output_dir
):
    reader = Payroll(spark, hostile_dir)
    stored_master = StoredMaster(spark, output_dir)
    stored_master.start_from(reader.master())
    for month in (8, 1, 8, 3):
        stored_master.merge(reader.changes().filter(f"month(changed_at) = {month}"))
    stored_master.start_from(reader.master())
    assert_matches_sql(
        stored_master.read(), result_sql(employee_master_merge), hostile_dir
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("job", [employee_master_history, demographic_change_feed])
@pytest.mark.parametrize("minutes", [2, 600])
def test_chunking_skewed_key_preserves_result(spark, tmp_path, job, minutes):
    rng = random.Random(3)
    dst_transition_day = datetime(2021, 3, 14)
    changes = [
        make_change(
            change_id,
            rng.choice("UUUUD"),
            dst_transition_day + timedelta(minutes=rng.randrange(minutes)),
            mst_id=1 if change_id > 20 else change_id,
            status_code=rng.choice("AAAAI"),
        )
        for change_id in range(300)
    ]
    data_dir = write_tables(tmp_path, changes=changes)
    assert_matches_sql(job(spark, data_dir), result_sql(job), data_dir)


def test_linkage_is_transitive_across_ssn_and_name_matches(spark, tmp_path):
    ids = random.Random(5).sample(range(1, 100), 12)
    linked_records = [
        record(
            mst_id,
            employee_no=position // 4,
            ssn=str(900000100 + position // 2),
            first_name="Ana",
            last_name=f"Name{(position + 1) // 2}",
            birth_date=19800101,
        )
        for position, mst_id in enumerate(ids)
    ]
    history = [check(1, employee_no, 20210813) for employee_no in range(3)]
    data_dir = write_tables(
        tmp_path, master=[*linked_records, record(100)], history=history
    )
    expected = [(mst_id, min(ids), 12, 120) for mst_id in sorted(ids)] + [
        (100, 100, 1, 0)
    ]
    assert collect_sorted(person_linkage(spark, data_dir)) == expected


def test_connected_components_match_reference_and_converge_quickly(spark, monkeypatch):
    rng = random.Random(11)
    chain_edges = [(node, node + 1) for node in range(1000, 1060)]
    edges = chain_edges + [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))

    large_star_spy = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star_spy)
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, min(members))
        for node, members in sorted(component_by_node.items())
        if node != min(members)
    ]
    assert collect_sorted(roots_df) == expected
    assert large_star_spy.call_count <= 7
