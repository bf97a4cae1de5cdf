"""Every feedlake job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans import archive, archive_upkeep, end_to_end, insights, lifecycle, posts, search, source_rows, star_schema, topic
from feedlake.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "clean_source_rows": source_rows.clean_source_rows,
    "preview_curated": source_rows.preview_curated,
    "validate_source_rows": source_rows.validate_source_rows,
    "tag_counts": source_rows.tag_counts,
    "top_pins_by_followers": source_rows.top_pins_by_followers,
    "unparsed_follower_counts": source_rows.unparsed_follower_counts,
    "placeholder_counts": source_rows.placeholder_counts,
    "duplicate_source_pins": source_rows.duplicate_source_pins,
    "row_at_offset": source_rows.row_at_offset,
    "emulate_posting_draws": source_rows.emulate_posting_draws,
    "emulate_popular_posting": source_rows.emulate_popular_posting,
    "source_extract_full": source_rows.source_extract_full,
    "publish_source_records": source_rows.publish_source_records,
    "custom_rule_udf": source_rows.custom_rule_udf,
    "validate_posts": posts.validate_posts,
    "conform_posts": posts.conform_posts,
    "api_ingest_posts": posts.api_ingest_posts,
    "number_posts": posts.number_posts,
    "repair_rejected_posts": posts.repair_rejected_posts,
    "duplicate_post_bursts": posts.duplicate_post_bursts,
    "post_acceptance_by_day": posts.post_acceptance_by_day,
    "source_rows_never_posted": posts.source_rows_never_posted,
    "hourly_ingest_dashboard": posts.hourly_ingest_dashboard,
    "dedupe_redelivered_messages": topic.dedupe_redelivered_messages,
    "decode_messages": topic.decode_messages,
    "batch_clean_topic": topic.batch_clean_topic,
    "quarantine_bad_messages": topic.quarantine_bad_messages,
    "category_summary": topic.category_summary,
    "category_trend_daily": topic.category_trend_daily,
    "clean_column_profile": topic.clean_column_profile,
    "conflicting_pin_versions": topic.conflicting_pin_versions,
    "curated_daily_partitions": topic.curated_daily_partitions,
    "curated_upsert_by_unique_id": topic.curated_upsert_by_unique_id,
    "top_pins_by_message_count": topic.top_pins_by_message_count,
    "messages_per_hour": topic.messages_per_hour,
    "late_messages": topic.late_messages,
    "offset_gaps": topic.offset_gaps,
    "resume_after_stop": topic.resume_after_stop,
    "partition_lag": topic.partition_lag,
    "schema_drift_report": topic.schema_drift_report,
    "source_vs_topic_reconcile": topic.source_vs_topic_reconcile,
    "category_share_shift": topic.category_share_shift,
    "follower_count_drift": topic.follower_count_drift,
    "archive_bucket_state": archive.archive_bucket_state,
    "archive_overwrite_conflicts": archive.archive_overwrite_conflicts,
    "archive_run_summary": archive.archive_run_summary,
    "batch_clean_archive": archive.batch_clean_archive,
    "batch_followers_all_objects": archive.batch_followers_all_objects,
    "archive_topic_to_objects": archive.archive_topic_to_objects,
    "archive_resumed_runs": archive.archive_resumed_runs,
    "archive_backfill_from_topic": archive_upkeep.archive_backfill_from_topic,
    "archive_pack_objects": archive_upkeep.archive_pack_objects,
    "approx_distinct_pins_per_category": insights.approx_distinct_pins_per_category,
    "approx_follower_quantiles": insights.approx_follower_quantiles,
    "approx_top_pins": insights.approx_top_pins,
    "duplicate_pin_groups": insights.duplicate_pin_groups,
    "near_duplicate_pins": insights.near_duplicate_pins,
    "category_classifier": insights.category_classifier,
    "archive_daily_refresh": archive.archive_daily_refresh,
    "archive_recover_lost_records": archive.archive_recover_lost_records,
    "feed_end_to_end": end_to_end.feed_end_to_end,
    "pin_lifecycle": lifecycle.pin_lifecycle,
    "post_to_topic_latency": lifecycle.post_to_topic_latency,
    "pin_version_history": lifecycle.pin_version_history,
    "pin_best_record": lifecycle.pin_best_record,
    "post_change_audit": lifecycle.post_change_audit,
    "reporting_star_schema": star_schema.reporting_star_schema,
    "pin_search_index": search.pin_search_index,
    "related_pins": search.related_pins,
    "tag_association_rules": search.tag_association_rules,
    "repair_bad_messages": topic.repair_bad_messages,
    "topic_rekey_by_pin": topic.topic_rekey_by_pin,
    "stream_clean_topic": streams.stream_clean_topic,
    "stream_dedupe_messages": streams.stream_dedupe_messages,
    "stream_archive_topic": streams.stream_archive_topic,
    "stream_reject_quarantine": streams.stream_reject_quarantine,
    "stream_validate_posts": streams.stream_validate_posts,
    "stream_category_counts_hourly": streams.stream_category_counts_hourly,
    "stream_hourly_top_pins": streams.stream_hourly_top_pins,
    "stream_approx_distinct_pins_hourly": streams.stream_approx_distinct_pins_hourly,
    "stream_partition_progress": streams.stream_partition_progress,
    "stream_curated_upsert": streams.stream_curated_upsert,
    "stream_console_sink": streams.stream_console_sink,
}
