"""Check each built-in query that has reference SQL against that SQL, on generated and edge-case data."""

import pytest

from loadbay.plans import (
    conversions,
    history,
    incremental,
    report_run,
    report_steps,
    tables,
    text_steps,
    thread_documents,
    uploads,
)
from loadbay.quality import columns as column_checks
from loadbay.quality import lines as line_checks
from loadbay.quality import posts as post_checks
from loadbay.quality import reconciliation
from loadbay.quality import uploads as upload_checks
from loadbay.reports import names, people, scores, scripts, tags, threads, users
from tests.support import (
    assert_matches_sql,
    require_data_folder,
    run_cases_concurrently,
)

REFERENCE_SQL_BY_QUERY = {
    scores.user_year_scores: scores.USER_YEAR_SCORES_SQL,
    scores.user_year_presence_flags: scores.USER_YEAR_PRESENCE_FLAGS_SQL,
    scores.report_change_diff: scores.REPORT_CHANGE_DIFF_SQL,
    users.top_users_per_year: users.TOP_USERS_PER_YEAR_SQL,
    users.user_score_trend: users.USER_SCORE_TREND_SQL,
    users.user_year_median_scores: users.USER_YEAR_MEDIAN_SCORES_SQL,
    users.year_score_rollup: users.YEAR_SCORE_ROLLUP_SQL,
    users.user_cohort_retention: users.USER_COHORT_RETENTION_SQL,
    tags.tag_year_scores: tags.TAG_YEAR_SCORES_SQL,
    tags.tag_top_answerers: tags.TAG_TOP_ANSWERERS_SQL,
    tags.tag_pair_counts: tags.TAG_PAIR_COUNTS_SQL,
    threads.question_answer_summary: threads.QUESTION_ANSWER_SUMMARY_SQL,
    threads.user_communities: threads.USER_COMMUNITIES_SQL,
    names.names_typed_load: names.NAMES_TYPED_LOAD_SQL,
    names.names_top_per_year: names.NAMES_TOP_PER_YEAR_SQL,
    names.names_gender_align: names.NAMES_GENDER_ALIGN_SQL,
    people.people_coffee_by_location: people.PEOPLE_COFFEE_BY_LOCATION_SQL,
    scripts.script_speaker_stats: scripts.SCRIPT_SPEAKER_STATS_SQL,
    post_checks.score_cast_failures: post_checks.SCORE_CAST_FAILURES_SQL,
    post_checks.report_input_audit: post_checks.REPORT_INPUT_AUDIT_SQL,
    column_checks.post_column_profile: column_checks.POST_COLUMN_PROFILE_SQL,
    post_checks.orphan_post_check: post_checks.ORPHAN_POST_CHECK_SQL,
    post_checks.late_arrival_report: post_checks.LATE_ARRIVAL_REPORT_SQL,
    column_checks.column_type_suggestions: column_checks.COLUMN_TYPE_SUGGESTIONS_SQL,
    post_checks.post_correction_report: post_checks.POST_CORRECTION_REPORT_SQL,
    post_checks.owner_spelling_variants: post_checks.OWNER_SPELLING_VARIANTS_SQL,
    upload_checks.csv_file_validation: upload_checks.CSV_FILE_VALIDATION_SQL,
    upload_checks.csv_header_drift: upload_checks.CSV_HEADER_DRIFT_SQL,
    line_checks.line_width_audit: line_checks.LINE_WIDTH_AUDIT_SQL,
    reconciliation.delivery_reconciliation: reconciliation.DELIVERY_RECONCILIATION_SQL,
    reconciliation.publish_reconciliation: reconciliation.PUBLISH_RECONCILIATION_SQL,
    conversions.csv_export: conversions.CSV_EXPORT_SQL,
    conversions.people_json_to_table: conversions.PEOPLE_JSON_TO_TABLE_SQL,
    conversions.decode_text: conversions.DECODE_TEXT_SQL,
    conversions.local_date_archive: conversions.LOCAL_DATE_ARCHIVE_SQL,
    conversions.map_lines_udf: conversions.MAP_LINES_UDF_SQL,
    incremental.answers_upsert: incremental.ANSWERS_UPSERT_SQL,
    incremental.user_year_scores_incremental: incremental.USER_YEAR_SCORES_INCREMENTAL_SQL,
    history.post_history_table: history.POST_HISTORY_SQL,
    thread_documents.thread_documents_to_topic: thread_documents.THREAD_DOCUMENTS_SQL,
    report_run.report_files_by_year: report_run.REPORT_FILES_BY_YEAR_SQL,
    tables.query_to_table: tables.TAG_ACTIVITY_SQL,
    uploads.csv_bad_record_quarantine: uploads.CSV_BAD_RECORD_QUARANTINE_SQL,
    report_steps.stored_answers: report_steps.STORED_ANSWERS_SQL,
    report_steps.keyed_answers: report_steps.KEYED_ANSWERS_SQL,
    report_steps.answer_years: report_steps.ANSWER_YEARS_SQL,
    report_steps.answer_digit_tests: report_steps.ANSWER_DIGIT_TESTS_SQL,
    report_steps.answers_with_digit: report_steps.ANSWERS_WITH_DIGIT_SQL,
    report_steps.answer_score_values: report_steps.ANSWER_SCORE_VALUES_SQL,
    report_steps.answer_group_sizes: report_steps.ANSWER_GROUP_SIZES_SQL,
    report_steps.answer_means: report_steps.ANSWER_MEANS_SQL,
    report_steps.joined_means: scores.USER_YEAR_SCORES_SQL,
    report_steps.leading_means: report_steps.LEADING_MEANS_SQL,
    report_steps.report_from_query_text: scores.USER_YEAR_SCORES_SQL,
    report_steps.exported_report: scores.USER_YEAR_SCORES_SQL,
    text_steps.strip_quotes_crlf: text_steps.STRIP_QUOTES_CRLF_SQL,
    text_steps.people_pieces: text_steps.PEOPLE_PIECES_SQL,
    text_steps.people_fields: text_steps.PEOPLE_FIELDS_SQL,
    text_steps.people_documents: text_steps.PEOPLE_DOCUMENTS_SQL,
    text_steps.published_people_lines: text_steps.PUBLISHED_PEOPLE_LINES_SQL,
    text_steps.name_records: text_steps.NAME_RECORDS_SQL,
    text_steps.script_records: text_steps.SCRIPT_RECORDS_SQL,
    text_steps.script_kept_text: text_steps.SCRIPT_KEPT_TEXT_SQL,
    text_steps.first_episodes: text_steps.FIRST_EPISODES_SQL,
    text_steps.object_segments: text_steps.OBJECT_SEGMENTS_SQL,
    text_steps.object_marker_tests: text_steps.OBJECT_MARKER_TESTS_SQL,
    text_steps.deliverable_objects: text_steps.DELIVERABLE_OBJECTS_SQL,
    text_steps.message_dates: text_steps.MESSAGE_DATES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    def check_query(query) -> None:
        for data_dir in (odd_dir, require_data_folder("sf0.001")):
            assert_matches_sql(
                query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query]
            )

    return run_cases_concurrently(
        request, spark, test_query_matches_its_sql, check_query
    )


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()
