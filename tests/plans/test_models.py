"""Model tests. Predictive quality is evaluated on held-out rows."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from closepass.plans.models.clusters import approach_clusters
from closepass.plans.models.diameter import diameter_imputation
from closepass.plans.models.hazard import hazard_classifier
from closepass.plans.models.unusual import unusual_approach_scores
from closepass.plans.models.volume import daily_volume_forecast
from closepass.schemas import HAZARD_FLAG
from closepass.sources.tables import Table
from closepass.streaming.enrichment import stream_hazard_scoring
from closepass.streaming.job import StreamSettings
from tests import by_hand
from tests.builders import message, read_rows, record, stored_row
from tests.compare import assert_same_rows, to_tuples

AXES = ["size_z", "speed_z", "distance_z"]


def roc_auc(scored_pdf: pd.DataFrame) -> float:
    labels = scored_pdf[HAZARD_FLAG].astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scored_pdf.probability.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels.astype(bool), probability, 1 - probability)).mean()


def with_later_rows_changed(data, data_dir, cutoff, get_overrides):
    rows = read_rows(data_dir, "stored_approaches")
    return data(
        stored_approaches=[
            row | get_overrides(row) if (row["date"] or "") >= cutoff else row
            for row in rows
        ]
    )


def test_hazard_classifier_beats_base_rate_and_saves_metrics(
    spark, large_sample_dir, output
):
    scored_pdf = hazard_classifier(spark, large_sample_dir, output).toPandas()
    rows, _ = by_hand.points(large_sample_dir)
    assert (
        len(scored_pdf) == sum(row["date"] >= "2024" for row in rows)
        and scored_pdf.probability.between(0, 1).all()
    )

    labeled_pdf = scored_pdf.dropna()
    base_rate = np.mean(
        [
            row[HAZARD_FLAG]
            for row in rows
            if row["date"] < "2024" and row[HAZARD_FLAG] is not None
        ]
    )
    loss = log_loss(labeled_pdf[HAZARD_FLAG], labeled_pdf.probability)
    assert roc_auc(labeled_pdf) > 0.85 and loss < 0.75 * log_loss(
        labeled_pdf[HAZARD_FLAG], base_rate
    )
    metrics = Table(spark, f"{output}/hazard_model_quality").read().first()
    assert (metrics.roc_auc, metrics.log_loss) == pytest.approx(
        (roc_auc(labeled_pdf), loss), abs=1e-4
    )


def test_holdout_labels_do_not_leak_into_probabilities(spark, sample_dir, data):
    flipped_dir = with_later_rows_changed(
        data, sample_dir, "2024", lambda row: {HAZARD_FLAG: not row[HAZARD_FLAG]}
    )
    expected = to_tuples(hazard_classifier(spark, sample_dir).drop(HAZARD_FLAG))
    assert_same_rows(hazard_classifier(spark, flipped_dir).drop(HAZARD_FLAG), expected)


def test_messages_are_scored_exactly_when_their_measures_are_valid(spark, any_dir):
    scored_df = stream_hazard_scoring(spark, any_dir).selectExpr(
        "* EXCEPT (probability)", "probability BETWEEN 0 AND 1"
    )
    expected = []
    for position, payload in by_hand.messages(any_dir).items():
        _, _, _, size, flag, _, speed, distance = by_hand.either_record(payload)
        expected.append(
            (*position, flag, all(map(by_hand.valid, (size, speed, distance))) or None)
        )
    assert_same_rows(scored_df, expected)


def test_streaming_hazard_scores_exceed_auc_threshold(spark, large_sample_dir):
    assert (
        roc_auc(stream_hazard_scoring(spark, large_sample_dir).toPandas().dropna())
        > 0.8
    )


def test_stream_loads_saved_model_and_reuses_it_after_restart(
    spark, sample_dir, awkward_dir, data, output
):
    hazard_classifier(spark, sample_dir, output)
    data_dir = data(
        topic_messages=[message(0, record(size=0.5, distance=2e6, flag=True))]
    )
    stream_hazard_scoring(spark, data_dir, StreamSettings(output))

    hazard_classifier(spark, awkward_dir, output)
    data(topic_messages=[message(1, record(size=0.5, distance=2e6, flag=False))])
    first, second = stream_hazard_scoring(
        spark, data_dir, StreamSettings(output)
    ).collect()
    assert first.probability == second.probability > 0.7


def test_diameter_imputation_beats_mean_baseline(spark, large_sample_dir):
    predictions_pdf = diameter_imputation(spark, large_sample_dir).toPandas()
    assert np.isfinite(np.log(predictions_pdf.predicted_km)).all()
    assert (
        predictions_pdf.actual_km.isna() == (predictions_pdf.role == "imputed")
    ).all()

    rows, features = by_hand.points(large_sample_dir)
    is_training = np.array([row["date"] < "2024" for row in rows])
    actual, predicted = np.log10(
        predictions_pdf.dropna()[["actual_km", "predicted_km"]].to_numpy().T
    )
    assert len(actual) == (~is_training).sum()
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(
        features[is_training, 0].mean() - actual
    )


def test_holdout_diameters_do_not_leak_into_predictions(spark, sample_dir, data):
    def double_diameter(row):
        return {
            "estimated_diameter_max": row["estimated_diameter_max"]
            and 2 * row["estimated_diameter_max"]
        }

    doubled_dir = with_later_rows_changed(data, sample_dir, "2024", double_diameter)
    expected = to_tuples(diameter_imputation(spark, sample_dir).drop("actual_km"))
    assert_same_rows(
        diameter_imputation(spark, doubled_dir).drop("actual_km"), expected
    )


def test_forecast_beats_mean_baseline(spark, large_sample_dir):
    daily_counts = Counter(
        by_hand.parse_iso_date(day)
        for _, day in by_hand.copies_by_approach(large_sample_dir)
    )
    forecast_start = date(2024, 2, 1)
    mean = (
        sum(count for day, count in daily_counts.items() if day < forecast_start)
        / (forecast_start - min(daily_counts)).days
    )
    forecast_pdf = (
        daily_volume_forecast(spark, large_sample_dir).orderBy("day").toPandas()
    )

    assert forecast_pdf.actual.tolist() == [
        daily_counts[forecast_start + timedelta(days_ahead)] for days_ahead in range(28)
    ]
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() < 0.5 * (
        mean - forecast_pdf.actual
    ).abs().mean()


def test_forecast_stays_bounded_on_short_volatile_history(spark, data):
    daily_counts = {26: 2000, 28: 1, 29: 1500, 31: 3}
    rows = [
        stored_row(str(i), f"2024-01-{day}")
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    forecast_df = daily_volume_forecast(spark, data(stored_approaches=rows))
    assert all(0 < row.forecast < 10_000 for row in forecast_df.collect())


def test_holdout_rows_do_not_leak_into_forecast(spark, sample_dir, data):
    null_names_dir = with_later_rows_changed(
        data, sample_dir, "2024-02", lambda _: {"name": None}
    )
    expected = to_tuples(daily_volume_forecast(spark, sample_dir).drop("actual"))
    assert_same_rows(
        daily_volume_forecast(spark, null_names_dir).drop("actual"), expected
    )


def test_clusters_are_compact_and_centroids_and_scaling_are_saved(
    spark, sample_dir, output
):
    clustered_pdf = approach_clusters(spark, sample_dir, output).toPandas()
    rows, features = by_hand.points(sample_dir)
    aligned_pdf = clustered_pdf.set_index(["name", "date"]).loc[
        [(row["name"], row["date"]) for row in rows]
    ]
    scaled_features = aligned_pdf[AXES].to_numpy()
    labels = aligned_pdf.cluster_no.to_numpy()
    assert scaled_features == pytest.approx(
        (features - features.mean(axis=0)) / features.std(axis=0)
    )

    cluster_means = clustered_pdf.groupby("cluster_no")[AXES].mean()
    squared_distances = (
        (scaled_features[:, None] - cluster_means.to_numpy()) ** 2
    ).sum(axis=2)
    assert cluster_means.index.tolist() == list(range(6))
    assert (
        squared_distances.argmin(axis=1) == labels
    ).mean() > 0.97 and squared_distances[np.arange(len(labels)), labels].mean() < 1.3

    centroids_pdf = (
        Table(spark, f"{output}/cluster_centres")
        .read()
        .orderBy("cluster_no")
        .toPandas()
    )
    assert centroids_pdf[AXES].to_numpy() == pytest.approx(
        cluster_means.to_numpy(), abs=0.05
    )
    scaling_df = Table(spark, f"{output}/cluster_scaling").read()
    assert_same_rows(
        scaling_df,
        zip(AXES, features.mean(axis=0).tolist(), features.std(axis=0).tolist()),
    )


def test_constant_feature_scales_to_zero_and_outlier_does_not_collapse_clusters(
    spark, data
):
    rows = [stored_row(str(i), speed=10 + i / 100) for i in range(120)] + [
        stored_row(speed=1e30)
    ]
    clustered_pdf = approach_clusters(spark, data(stored_approaches=rows)).toPandas()
    assert (
        set(clustered_pdf.size_z) == {0.0} and clustered_pdf.cluster_no.nunique() == 6
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, any_dir):
    rows, features = by_hand.points(any_dir)
    train_features = features[[row["date"] < "2024" for row in rows]]
    deviations = features - train_features.mean(axis=0)
    scores = (
        (deviations @ np.linalg.inv(np.cov(train_features.T)) * deviations)
        .sum(axis=1)
        .tolist()
    )
    expected = [
        (row["name"], row["date"], score, score > 16.27)
        for row, score in zip(rows, scores)
    ]
    assert_same_rows(
        unusual_approach_scores(spark, any_dir),
        [row for row in expected if row[1] >= "2024"],
    )


DEGENERATE_HISTORIES = {
    "three points": [(1.0, 2.0, 3.0), (2.0, 7.0, 1.0), (5.0, 3.0, 9.0)],
    "a constant measure": [(0.3, 1.0 + step, 1.0 + step % 4) for step in range(20)],
    "two equal measures": [
        (1.0 + step, 1.0 + step, 1.0 + step % 4) for step in range(20)
    ],
    "one point": [(1.0, 1.0, 1.0)],
}


@pytest.fixture(params=DEGENERATE_HISTORIES)
def degenerate_dir(request, data):
    train_rows = [
        stored_row(str(i), "2023-05-05", size=size, speed=speed, distance=distance)
        for i, (size, speed, distance) in enumerate(DEGENERATE_HISTORIES[request.param])
    ]
    return data(stored_approaches=[*train_rows, stored_row("later")])


def test_anomaly_score_is_null_without_invertible_covariance(spark, degenerate_dir):
    assert unusual_approach_scores(spark, degenerate_dir).collect() == [
        ("later", "2024-02-10", None, None)
    ]


def test_other_models_return_valid_predictions_on_degenerate_data(
    spark, degenerate_dir
):
    assert 0 <= hazard_classifier(spark, degenerate_dir).first().probability <= 1
    assert 0 < diameter_imputation(spark, degenerate_dir).first().predicted_km < np.inf
    assert all(
        0 <= row.forecast < np.inf
        for row in daily_volume_forecast(spark, degenerate_dir).collect()
    )
    assert all(
        0 <= row.cluster_no < 6
        for row in approach_clusters(spark, degenerate_dir).collect()
    )
