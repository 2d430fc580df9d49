"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory and returns its result."""

from closepass.plans.analysis import (
    distributions,
    names,
    objects,
    records,
    risk,
    similarity,
    suspects,
    traffic,
)
from closepass.plans.ingest import (
    changes,
    daily,
    documents,
    fetch,
    listings,
    normalize,
    producer,
    runs,
    salvage,
)
from closepass.plans.maintenance import (
    cleaning,
    compaction,
    corrections,
    export,
    history,
    merge,
    small_files,
    summary,
)
from closepass.plans.models import clusters, diameter, hazard, unusual, volume
from closepass.plans.monitoring import (
    delivery,
    estimates,
    feeds,
    overlaps,
    payloads,
    reconciliation,
    stored_rows,
)
from closepass.streaming import (
    archive,
    consumer,
    drain,
    enrichment,
    landing,
    lateness,
    repeats,
    responses,
    resume,
    sessions,
    status,
    validation,
)

JOBS_BY_AREA = {
    "Fetching and publishing": (
        runs.request_windows,
        runs.catchup_run_plan,
        runs.backfill_request_plan,
        runs.start_due_runs,
        fetch.live_feed_fetch,
        daily.daily_fetch_and_publish,
        documents.feed_date_counts,
        documents.validate_feed_documents,
        listings.flatten_feed_objects,
        listings.all_approach_entries,
        producer.daily_feed_to_topic,
        producer.runs_to_topic,
        changes.publish_changes_only,
        changes.sync_feed_snapshots,
    ),
    "Loading": (
        consumer.feed_to_table,
        consumer.topic_to_table,
        consumer.records_to_table,
        consumer.append_to_existing_table,
        consumer.live_broker_to_store,
        validation.validated_topic_load,
        resume.resume_from_commits,
        drain.rate_limited_drain,
        archive.replay_safe_raw_archive,
        responses.rolling_daily_ingest,
        landing.load_landing_folder,
        normalize.normalize_messages,
        salvage.salvage_rejected_messages,
    ),
    "Maintaining the table": (
        compaction.compact_with_stable_ids,
        compaction.expire_superseded_rows,
        small_files.merge_small_files,
        merge.merge_topic_into_table,
        corrections.reload_date_range,
        corrections.repair_missing_measures,
        cleaning.clean_typed_table,
        history.approach_version_history,
        history.approaches_as_of,
        summary.refresh_daily_summary,
        export.export_monthly_files,
        export.republish_table_to_topic,
    ),
    "Monitoring": (
        feeds.run_fetch_outcomes,
        feeds.feed_outage_spells,
        overlaps.lookback_yield,
        overlaps.feed_agreement,
        delivery.topic_partition_audit,
        delivery.consumer_lag_history,
        payloads.message_key_drift,
        payloads.float_precision_loss,
        reconciliation.stage_reconciliation,
        reconciliation.stage_latency,
        stored_rows.stored_column_profile,
        stored_rows.duplication_and_freshness,
        estimates.approx_rolling_distinct_objects,
        estimates.approx_measure_quantiles,
        estimates.approx_frequent_names,
        estimates.approx_already_stored,
    ),
    "Live views": (
        repeats.stream_distinct_records,
        repeats.stream_rule_alerts,
        status.stream_daily_hazard_counts,
        status.stream_object_tracker,
        status.stream_traffic_windows,
        sessions.stream_listing_sessions,
        responses.stream_run_response_match,
        lateness.stream_late_messages,
        enrichment.stream_history_enrichment,
        enrichment.stream_hazard_scoring,
    ),
    "Analysis": (
        traffic.closest_approaches_per_day,
        traffic.weekly_risk_digest,
        traffic.rolling_activity_spikes,
        records.closest_since,
        objects.object_catalog,
        objects.hazard_flag_changes,
        objects.object_visits,
        objects.discovery_cohorts,
        names.parse_designations,
        names.name_variant_groups,
        names.object_identity_groups,
        risk.size_distance_risk_cube,
        risk.impact_energy_ranking,
        risk.threat_frontier,
        risk.alert_rule_backtest,
        distributions.monthly_measure_percentiles,
        distributions.monthly_distribution_drift,
        distributions.cumulative_size_distribution,
        distributions.measure_correlations,
        similarity.lookalike_approach_pairs,
        similarity.fragment_families,
        similarity.approx_nearest_analogues,
        suspects.estimate_revisions,
        suspects.clipped_velocity_outliers,
        suspects.stratified_review_sample,
    ),
    "Models": (
        hazard.hazard_classifier,
        diameter.diameter_imputation,
        volume.daily_volume_forecast,
        clusters.approach_clusters,
        unusual.unusual_approach_scores,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
