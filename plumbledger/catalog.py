"""Registry of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from plumbledger.incremental.contract_view import merge_contracts
from plumbledger.incremental.corrections import merge_corrections, merge_entries
from plumbledger.incremental.labour import merge_reports
from plumbledger.incremental.lineage import merge_delivery
from plumbledger.incremental.vendors import merge_records
from plumbledger.learning import aliases, manhours, review_ranking
from plumbledger.plans.billing import hazards, orphans, spend, vendor_master, views
from plumbledger.plans.costs import audits as cost_audits
from plumbledger.plans.costs import cleaning as cost_cleaning
from plumbledger.plans.costs import profiles as cost_profiles
from plumbledger.plans.labour import accuracy as labour_accuracy
from plumbledger.plans.labour import cleaning as labour_cleaning
from plumbledger.plans.labour import profiles as labour_profiles
from plumbledger.plans.landing import land_cost_export, land_progress_export
from plumbledger.plans.ledger import differences, refresh, restart, shortcuts
from plumbledger.plans.ledger import publish as ledger
from plumbledger.plans.vendors import evidence, master, resolution, review, scoring
from plumbledger.streaming.billing import (
    attach_vendor_to_payments,
    maintain_current_vendors,
)
from plumbledger.streaming.costs import (
    clean_costs,
    monitor_daily_quality,
    track_quarantine_turnaround,
)
from plumbledger.streaming.labour import track_labour_status
from plumbledger.streaming.vendors import maintain_review_queue


class Job(NamedTuple):
    """A job function and the names of the input tables passed after its first argument."""

    function: Callable
    tables: tuple[str, ...] = ()


BATCH_JOBS = {
    job.__name__: job
    for job in (
        ledger.cost_ledger_publish,
        ledger.cost_ledger_stage_log,
        restart.cost_ledger_restart,
        differences.booked_ledger_publish,
        refresh.full_refresh,
        shortcuts.rejected_shortcut_guards,
        labour_cleaning.labour_clean,
        labour_cleaning.labour_clean_with_stops,
        labour_cleaning.labour_complete_calendar,
        labour_cleaning.labour_rolling_median_fill,
        labour_profiles.labour_missing_profile,
        labour_profiles.site_labour_medians,
        labour_profiles.labour_monthly_totals,
        labour_profiles.labour_impossible_hours,
        labour_profiles.site_absent_days,
        labour_profiles.labour_reporting_gaps,
        labour_accuracy.labour_strategy_totals,
        labour_accuracy.labour_fill_accuracy,
        cost_cleaning.money_parse,
        cost_cleaning.cost_entries_clean,
        cost_cleaning.cost_quarantine,
        cost_profiles.amount_format_top,
        cost_profiles.cost_coercion_profile,
        cost_profiles.cost_parse_accuracy,
        cost_profiles.rounding_gap_by_contract,
        cost_profiles.approx_amount_quantiles,
        cost_audits.cost_row_accounting,
        cost_audits.line_total_mismatches,
        cost_audits.currency_mix_by_contract,
        cost_audits.amount_locale_suspects,
        cost_audits.cost_double_postings,
        cost_audits.money_display_render,
        resolution.vendor_name_keys,
        resolution.vendor_resolve,
        resolution.vendor_entity_dimension,
        resolution.vendor_resolve_blank_safe,
        resolution.vendor_alias_resolve,
        evidence.business_no_conflicts,
        evidence.business_no_spellings,
        evidence.vendor_alias_conflicts,
        review.vendor_review_queue,
        review.approx_review_queue,
        review.name_pair_similarity,
        review.review_case_groups,
        review.review_decisions_merge,
        review.review_constrained_merge,
        master.vendor_master_publish,
        scoring.vendor_registry_profile,
        scoring.vendor_strategy_scoreboard,
        scoring.vendor_false_merges,
        scoring.vendor_split_companies,
        scoring.review_threshold_sweep,
        scoring.fuzzy_name_clusters,
        scoring.fuzzy_contaminated_clusters,
        vendor_master.vendor_current_dimension,
        vendor_master.vendor_validity_intervals,
        vendor_master.vendor_revision_conflicts,
        views.contract_view_build,
        views.orphan_vendor_exposure,
        orphans.orphan_vendor_proposals,
        views.contract_point_in_time_view,
        views.cost_entries_with_vendor,
        spend.contract_reconciliation,
        spend.payment_repeated_periods,
        spend.grade_month_spend,
        spend.company_contract_totals,
        spend.review_queue_by_exposure,
        hazards.join_hazard_profile,
        hazards.join_inflation_by_grade,
        hazards.guarded_join_verdicts,
        hazards.one_to_one_join_audit,
        hazards.key_cardinality_report,
        hazards.foreign_key_coverage,
        hazards.approx_column_profile,
        hazards.approx_join_hot_keys,
        hazards.approx_join_size,
        manhours.learned_manhours_fill,
        review_ranking.learned_review_ranking,
        aliases.learned_alias_suggestions,
    )
}

LANDINGS = {"cost_entries": land_cost_export, "daily_progress": land_progress_export}

MERGES = {
    "cost_entries": Job(merge_entries, ("cost_entries",)),
    "cost_corrections": Job(merge_corrections, ("cost_corrections",)),
    "labour": Job(merge_reports, ("daily_progress", "holidays")),
    "vendor_records": Job(merge_records, ("vendor_registry",)),
    "contract_view": Job(merge_contracts, ("contracts", "vendor_history")),
    "vendor_master": Job(
        merge_delivery, ("vendor_registry", "vendor_aliases", "review_decisions")
    ),
}

STREAMS = {
    "clean_costs": Job(clean_costs),
    "daily_quality": Job(monitor_daily_quality),
    "quarantine_turnaround": Job(track_quarantine_turnaround),
    "labour_status": Job(track_labour_status, ("holidays",)),
    "current_vendors": Job(maintain_current_vendors),
    "payments": Job(attach_vendor_to_payments, ("contracts", "vendor_history")),
    "review_queue": Job(maintain_review_queue),
}
