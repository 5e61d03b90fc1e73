"""Reference SQL for queries whose result plain SQL can state, kept as .sql files.

Each file sits beside the code of its query and is named for what it computes. The
statements run in DuckDB over the same Parquet tables registered as views under
their table names, and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Query name -> SQL file, relative to the package.
FILES: dict[str, str] = {
    "changed_users": "operators/sql/changed_members.sql",
    "published_guidelines": "operators/sql/published_guidelines.sql",
    "guidelines_including_drafts": "operators/sql/guidelines_with_disease_names.sql",
    "risk_rules": "operators/sql/risk_rules.sql",
    "expand_rules": "operators/sql/fresh_pending_rules.sql",
    "pending_rules": "operators/sql/pending_rules.sql",
    "matched_rules": "operators/sql/matched_rules.sql",
    "solution_catalog": "operators/sql/solution_catalog.sql",
    "rule_solutions": "operators/sql/rule_solutions.sql",
    "build_items": "operators/sql/built_items.sql",
    "upsert_items": "operators/sql/upserted_items.sql",
    "generate_checkup_items": "operators/sql/upserted_items.sql",
    "package_readiness": "operators/sql/package_readiness.sql",
    "refresh_stats": "operators/sql/refreshed_stats.sql",
    "age_ineligible_items": "operators/sql/age_ineligible_items.sql",
    "items_with_age": "operators/sql/items_open_to_cleaning.sql",
    "delete_ineligible": "operators/sql/items_without_ineligible.sql",
    "clean_ineligible_items": "operators/sql/items_without_ineligible.sql",
    "purge_items": "operators/sql/items_without_changed_members.sql",
    "attach_items": "operators/sql/attached_items.sql",
    "users_without_package": "operators/sql/accounts_without_package.sql",
    "registered_users": "operators/sql/registered_members.sql",
    "create_blank_packages": "operators/sql/packages_with_blank_for_new_accounts.sql",
    "onboard_new_users": "operators/sql/packages_with_blank_for_new_accounts.sql",
    "onboard_registered_users": "operators/sql/packages_with_blank_for_registered_changed.sql",
    "reset_packages": "operators/sql/reset_packages.sql",
    "publish_packages": "operators/sql/published_packages.sql",
    "release_packages": "operators/sql/published_packages.sql",
    "count_matched": "operators/sql/stats_with_matched_counts.sql",
    "count_generated": "operators/sql/stats_with_generated_counts.sql",
    "mark_evaluated": "operators/sql/users_marked_evaluated.sql",
    "mark_prepared": "operators/sql/users_marked_prepared.sql",
    "mark_generated": "operators/sql/users_marked_generated.sql",
    "mark_released": "operators/sql/users_marked_released.sql",
    "claim_rules": "operators/sql/claimed_rules.sql",
    "complete_rules": "operators/sql/completed_rules.sql",
    "late_changes": "operators/sql/late_changes.sql",
    "latest_profile_changes": "operators/sql/latest_profile_changes.sql",
    "stale_user_rules": "operators/sql/stale_user_rules.sql",
    "orphan_state_rows": "operators/sql/orphan_state_rows.sql",
    "stage_backlog": "operators/sql/stage_backlog.sql",
    "package_contents": "operators/sql/package_contents.sql",
    "catalog_gaps": "operators/sql/catalog_gaps.sql",
    "catalog_integrity": "operators/sql/catalog_integrity.sql",
    "load_state_tables": "operators/sql/table_row_counts.sql",
    "validate_state_tables": "operators/sql/state_table_violations.sql",
    "merge_profile_changes": "operators/sql/merged_profiles.sql",
    "quarantined_changes": "operators/sql/quarantined_changes.sql",
}


def statements() -> dict[str, str]:
    return {name: (_ROOT / rel).read_text() for name, rel in FILES.items() if (_ROOT / rel).exists()}
