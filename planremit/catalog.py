"""Registry of the jobs that run on a directory of payroll tables, and their reference SQL."""

from __future__ import annotations

import sys
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from planremit.plans.audits import distortions, postings, runs, sample
from planremit.plans.compliance import contributions, eligibility, loans
from planremit.plans.delivery import preflight, protected_master, replies, transmission
from planremit.plans.estimates import (
    employment_type,
    expected_contribution,
    forecast,
    sketches,
    stop_risk,
)
from planremit.plans.ledgers import hours, money
from planremit.plans.loading import exports, profile, snapshot, validation, year_totals
from planremit.plans.master import history, identity, merge
from planremit.plans.reports import (
    census,
    corrected,
    extract,
    preaggregated,
    reruns,
    summary,
    weekly,
)
from planremit.streaming import (
    headcount,
    limit_watch,
    loan_spells,
    remittances,
    report_figures,
    unmatched,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        weekly.weekly_report,
        extract.payroll_extract,
        extract.weekly_report_breakdown,
        corrected.weekly_report_corrected,
        corrected.weekly_report_all_employers,
        preaggregated.service_hours_to_date,
        preaggregated.deduction_totals_by_code,
        preaggregated.preaggregated_report_as_written,
        reruns.weekly_report_amendments,
        reruns.weekly_report_rerun,
        reruns.weekly_report_backfill,
        census.participant_census,
        census.year_end_census,
        summary.weekly_company_summary,
        preflight.weekly_report_preflight,
        transmission.weekly_transmission,
        replies.provider_reply_reconciliation,
        protected_master.protected_master_export,
        snapshot.source_snapshot_load,
        exports.deduction_export_ingest,
        validation.master_validation,
        validation.pay_record_validation,
        profile.source_profile,
        year_totals.incremental_year_totals,
        merge.employee_master_merge,
        history.employee_master_history,
        history.demographic_change_feed,
        identity.ssn_conflicts,
        identity.ssn_typo_pairs,
        identity.person_linkage,
        hours.ytd_ledger,
        hours.trailing_year_hours,
        hours.eligibility_hours_reached,
        hours.anniversary_year_hours,
        money.deductions_by_source,
        money.remittance_control_totals,
        money.negative_carry_forward,
        distortions.report_overstatement_audit,
        distortions.cross_company_deductions,
        distortions.ytd_hours_audit,
        runs.report_windows,
        runs.run_coverage,
        runs.unreported_deductions,
        runs.late_posting_corrections,
        postings.duplicate_deductions,
        postings.reversal_matching,
        postings.deduction_outliers,
        sample.audit_sample,
        eligibility.eligibility_as_of_check,
        eligibility.ineligible_contributions,
        contributions.contribution_limit_excess,
        contributions.contribution_changes,
        contributions.participation_rates,
        loans.missed_loan_payments,
        sketches.approx_contribution_quantiles,
        sketches.approx_participant_counts,
        expected_contribution.expected_contribution_model,
        stop_risk.contribution_stop_risk,
        forecast.remittance_forecast,
        employment_type.excluded_type_likelihood,
        report_figures.stream_report_figures,
        remittances.stream_remittance_totals,
        unmatched.stream_unmatched_deductions,
        limit_watch.stream_limit_watch,
        loan_spells.stream_loan_spells,
        headcount.stream_eligible_headcount,
    )
}


def result_sql(job: Job) -> str | None:
    """Return the DuckDB reference SQL for a job with default arguments; None for estimation jobs.

    The SQL file is named after the job and stored next to its module. It favours readability over
    scalability, and the tests compare the job's output against it.
    """
    package = sys.modules[job.__module__].__package__
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
