"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from swipewatch.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    bank,
    bank_sql,
    fraud,
    fraud_sql,
    history,
    history_sql,
    inbox,
    inbox_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql, fetch_sql_rows

SQL_BY_JOB = {
    inbox.feed_manifest: inbox_sql.FEED_MANIFEST,
    inbox.incomplete_drops: inbox_sql.INCOMPLETE_DROPS,
    inbox.stage_transaction_files: inbox_sql.STAGED_TRANSACTIONS,
    inbox.load_transaction_facts: inbox_sql.TRANSACTION_FACTS,
    history.warehouse_feed_views: history_sql.FEED_VIEWS,
    history.terminal_changes: history_sql.TERMINAL_CHANGES,
    history.blacklist_changes: history_sql.BLACKLIST_CHANGES,
    history.transaction_corrections: history_sql.TRANSACTION_CORRECTIONS,
    history.terminal_history_build: history_sql.TERMINAL_HISTORY,
    history.blacklist_history_build: history_sql.BLACKLIST_HISTORY,
    history.blacklist_history_tombstones: history_sql.BLACKLIST_HISTORY_WITH_TOMBSTONES,
    history.transaction_history_build: history_sql.TRANSACTION_HISTORY,
    history.transaction_history_upsert: history_sql.TRANSACTION_HISTORY_FROM_INCREMENTS,
    history.terminal_history_merge: history_sql.MERGED_TERMINAL_HISTORY,
    history.transactions_latest_upsert: history_sql.UPSERTED_TRANSACTIONS,
    history.terminals_as_of: history_sql.TERMINALS_AS_OF,
    history.history_integrity_audit: history_sql.TERMINAL_INTEGRITY_VIOLATIONS,
    history.history_rollback: history_sql.ROLLED_BACK_HISTORY,
    history.history_compaction: history_sql.COMPACTED_HISTORY,
    history.history_late_day_repair: history_sql.LATE_DAY_DIFFERENCES,
    fraud.fraud_bad_passport: fraud_sql.BAD_PASSPORT_HITS,
    fraud.fraud_expired_account: fraud_sql.EXPIRED_ACCOUNT_HITS,
    fraud.fraud_city_hop: fraud_sql.CITY_HOP_HITS,
    fraud.fraud_amount_probing: fraud_sql.AMOUNT_PROBING_HITS,
    fraud.fraud_report_full: fraud_sql.FULL_REPORT,
    fraud.fraud_hit_evidence: fraud_sql.HIT_EVIDENCE,
    fraud.fraud_report_append: fraud_sql.APPENDED_HITS,
    fraud.fraud_report_backfill: fraud_sql.REPLAYED_REPORT,
    fraud.fraud_report_outdated: fraud_sql.OUTDATED_HITS,
    fraud.expiring_documents: fraud_sql.EXPIRING_DOCUMENTS,
    fraud.terminal_moves: fraud_sql.TERMINAL_MOVES,
    fraud.bad_passport_list: fraud_sql.PASSPORT_STOP_LIST,
    fraud.fraud_documents_event_time: fraud_sql.DOCUMENT_VIOLATIONS,
    fraud.fraud_city_hop_point_in_time: fraud_sql.POINT_IN_TIME_HOPS,
    fraud.fraud_probing_runs: fraud_sql.PROBING_RUNS,
    fraud.city_hop_false_alarms: fraud_sql.CITY_HOP_VERDICTS,
    fraud.city_hop_window_sweep: fraud_sql.CITY_HOPS_BY_LIMIT,
    fraud.probing_threshold_sweep: fraud_sql.PROBES_BY_THRESHOLD,
    fraud.fraud_summary_rollup: fraud_sql.REPORT_SUMMARY,
    fraud.fraud_exposure: fraud_sql.EXPOSURE,
    fraud.rule_precision: fraud_sql.RULE_PRECISION,
    activity.transactions_with_owner: activity_sql.TRANSACTIONS_WITH_OWNER,
    activity.transactions_with_terminal: activity_sql.TRANSACTIONS_WITH_TERMINAL,
    activity.multi_city_cards: activity_sql.MULTI_CITY_CARDS,
    activity.card_timeline: activity_sql.CARD_TIMELINE,
    activity.card_velocity: activity_sql.CARD_VELOCITY,
    activity.terminal_reject_ranking: activity_sql.TERMINAL_REJECT_RANKING,
    activity.common_point_of_compromise: activity_sql.POINTS_OF_COMPROMISE,
    activity.terminal_risk_propagation: activity_sql.PROPAGATED_RISK,
    audits.load_audit_counts: audits_sql.LOAD_COUNTS,
    audits.transaction_feed_profile: audits_sql.TRANSACTION_FEED_PROFILE,
    audits.duplicate_key_audit: audits_sql.INVALID_KEYS,
    audits.orphan_references: audits_sql.FOREIGN_KEY_VIOLATIONS,
    bank.replicate_bank_tables: bank_sql.BANK_COLUMN_PROFILE,
    bank.bank_clients_incremental_sync: bank_sql.SYNCED_CLIENTS,
    bank.near_duplicate_clients: bank_sql.NEAR_DUPLICATE_CLIENTS,
    bank.linked_client_rings: bank_sql.CLIENT_RINGS,
    bank.blacklist_link_distance: bank_sql.DISTANCES_TO_BLACKLIST,
    streams.stream_transaction_dedup: streams_sql.DISTINCT_TRANSACTIONS,
    streams.stream_document_screening: streams_sql.DOCUMENT_ALERTS,
    streams.stream_city_hop_alerts: streams_sql.CITY_HOP_ALERTS,
    streams.stream_probing_alerts: streams_sql.PROBING_ALERTS,
    streams.stream_terminal_reject_windows: streams_sql.REJECT_WINDOWS,
    streams.stream_card_sessions: streams_sql.CARD_SESSIONS,
    streams.stream_terminal_history: history_sql.TERMINAL_HISTORY_WITH_NULL_CHANGES,
}

pytestmark = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


def test_matches_sql_on_sample_tables(spark, small_dir, job):
    expected_columns, expected_rows = run_sql(small_dir, SQL_BY_JOB[job])
    actual_df = job(spark, small_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


@pytest.mark.usefixtures("thin_slices")
def test_matches_sql_on_edge_case_tables_with_small_slices(spark, tangled_dir, job):
    expected = fetch_sql_rows(tangled_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(spark, tangled_dir), expected)


def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(job(spark, empty_dir), fetch_sql_rows(empty_dir, SQL_BY_JOB[job]))
