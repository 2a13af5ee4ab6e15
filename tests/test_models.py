"""Tests that the models beat their baselines on held-out data and are free of data leakage."""

import math
import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import create_df, values
from trendloom import plain_sql
from trendloom.functions.sentiment import keyword_label, score_to_label
from trendloom.models import (
    breakout,
    dirichlet,
    forecast,
    queries,
    segmentation,
    sentiment,
    shapes,
    themes,
)
from trendloom.models.training import fit_term_vectorizer
from trendloom.operators.judgements import filter_valid_judgements
from trendloom.operators.readings import readings
from trendloom.sinks.keyed_table import load_table
from trendloom.sources.tables import read_items, read_table
from trendloom.streaming.model_scores import start_model_scores

LAST_DAY = "(SELECT date_trunc('day', max(crawled_at)) FROM trend_items)"


def run_reference_sql(sql, data_dir):
    return run_sql(plain_sql.expand_placeholders(sql), data_dir)


def label_accuracy(pdf, label_col):
    return (pdf[label_col] == pdf.human_label).mean()


@pytest.mark.parametrize("scale, lead_over_keywords", [(0.01, 0), (0.1, 0.05)])
def test_classifier_accuracy(spark, sample_dir, tmp_path, scale, lead_over_keywords):
    labels_df = read_table(spark, sample_dir(scale), "title_labels")
    pdf = sentiment.train_and_test(labels_df, tmp_path).toPandas()
    model_accuracy = label_accuracy(pdf, "predicted_label")
    keyword_accuracy = label_accuracy(pdf, "keyword_label")
    assert model_accuracy >= pdf.human_label.value_counts(normalize=True).max() + 0.1
    assert model_accuracy >= keyword_accuracy + lead_over_keywords
    assert pdf.confidence.between(0, 1).all()
    saved_metrics = values(load_table(spark, tmp_path / "accuracy"))
    assert saved_metrics == [
        pytest.approx((len(pdf), model_accuracy, keyword_accuracy))
    ]


def test_held_out_titles_are_excluded_from_training(spark, tmp_path):
    held_out_rows = [(n, f"secret {n // 5}", "POSITIVE") for n in range(50)]
    train_rows = [(5 * n + 1, f"plain {n}", "NEGATIVE") for n in range(10, 20)]
    labels_df = create_df(
        spark,
        held_out_rows + train_rows,
        "label_id bigint, title string, human_label string",
    )
    assert sentiment.train_and_test(labels_df, tmp_path).count() == 10
    hasher, slicer, _ = PipelineModel.load(f"{tmp_path}/model").stages
    feature_indices = slicer.getIndices()
    assert (
        hasher.indexOf("plain") in feature_indices
        and hasher.indexOf("secret") not in feature_indices
    )


def test_classify_matches_pipeline_without_slicer_or_classifier_transform(
    spark, monkeypatch
):
    labels = ["NEGATIVE", "NEUTRAL", "POSITIVE"]
    rows = [(f"t{n % 30} u{n % 7} once{n}", labels[n % 3]) for n in range(200)]
    judgements_df = create_df(spark, rows, "title string, human_label string")
    model = sentiment.train_classifier(judgements_df)
    pipeline_rows = (
        model.transform(sentiment._with_features(judgements_df))
        .orderBy("title")
        .collect()
    )
    for stage in model.stages[1:]:
        monkeypatch.setattr(
            stage, "transform", lambda _: pytest.fail("walks the whole model")
        )
    actual = values(
        sentiment.classify(judgements_df, model), "title", "model_score", "confidence"
    )
    assert actual == [
        (row.title, row.prediction - 1, pytest.approx(max(row.probability), abs=1e-12))
        for row in pipeline_rows
    ]


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_forecast_beats_last_value_baseline(spark, sample_dir, tmp_path, scale):
    pdf = forecast.train_and_test(
        read_items(spark, sample_dir(scale)), tmp_path
    ).toPandas()
    model_error = (np.log(pdf.forecast / pdf.heat) ** 2).mean()
    baseline_error = (np.log(pdf.previous_heat / pdf.heat) ** 2).mean()
    assert model_error < baseline_error
    saved_metrics = values(load_table(spark, tmp_path / "error"))
    assert saved_metrics == [pytest.approx((len(pdf), model_error, baseline_error))]


def test_forecast_covers_exactly_the_readings_with_history(spark, odd_dir):
    sql = f"""SELECT source, title, crawled_at, heat, lag(heat) OVER w AS previous_heat
        FROM @readings WHERE heat > 0 WINDOW w AS (PARTITION BY source, title ORDER BY crawled_at)
        QUALIFY row_number() OVER w > 3 AND crawled_at >= {LAST_DAY}
            AND crawled_at <= lag(crawled_at) OVER w + INTERVAL 15 MINUTE"""
    forecasts_df = queries.heat_forecast(spark, odd_dir)
    assert_tables_equal(forecasts_df.drop("forecast"), run_reference_sql(sql, odd_dir))
    assert all(0 < heat < np.inf for (heat,) in values(forecasts_df, "forecast"))


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_breakout_model_meets_auc_threshold(spark, sample_dir, tmp_path, scale):
    pdf = breakout.train_and_test(
        read_items(spark, sample_dir(scale)), tmp_path
    ).toPandas()
    score_diffs = (
        pdf.chance[pdf.reached].to_numpy()[:, None]
        - pdf.chance[~pdf.reached].to_numpy()
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2
    assert auc >= 0.7
    saved_metrics = load_table(spark, tmp_path / "quality").first()
    assert saved_metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_breakout_covers_exactly_the_last_days_entries(spark, odd_dir):
    sql = f"""SELECT source, title, min(crawled_at) AS entered_at,
            arg_min(rank_num, crawled_at) AS entry_rank,
            coalesce(min(crawled_at) FILTER (rank_num <= 3) <= entered_at + INTERVAL 1 HOUR, false)
                AS reached
        FROM @readings GROUP BY source, title HAVING entry_rank > 3 AND entered_at >= {LAST_DAY}"""
    predictions_df = queries.breakout_prediction(spark, odd_dir)
    assert_tables_equal(predictions_df.drop("chance"), run_reference_sql(sql, odd_dir))


def test_features_do_not_leak_future_data(spark, sample_dir):
    items_df = read_table(spark, sample_dir(0.001), "trend_items")
    crawl_times = [time for (time,) in values(items_df.select("crawled_at").distinct())]
    cutoff = [
        time for time in crawl_times if time > datetime(2025, 3, 5, tzinfo=timezone.utc)
    ][20]

    def collect_breakout_features(df):
        return values(
            breakout.list_entries(df)
            .where(F.col("entered_at") <= cutoff)
            .drop("reached")
        )

    def collect_forecast_features(df):
        targets_df = forecast.forecast_targets(df).where(F.col("crawled_at") <= cutoff)
        return values(targets_df.drop("heat"))

    assert (
        collect_breakout_features(items_df.where(items_df.crawled_at <= cutoff))
        == collect_breakout_features(items_df)
        != []
    )
    perturbed_heat = F.translate("hot_count", "12345", "23451")
    hot_count = F.when(items_df.crawled_at >= cutoff, perturbed_heat).otherwise(
        items_df.hot_count
    )
    assert (
        collect_forecast_features(items_df.withColumn("hot_count", hot_count))
        == collect_forecast_features(items_df)
        != []
    )


def test_shapes_are_sampled_evenly(spark, odd_dir):
    sql = """SELECT source, title, list(heat ORDER BY crawled_at) AS heats
        FROM @readings WHERE heat > 0 GROUP BY ALL HAVING count(*) >= 8"""
    rows = run_reference_sql(sql, odd_dir).to_pylist()
    curves = {(row["source"], row["title"]): row["heats"] for row in rows}
    actual = {
        row[:2]: row[2] for row in values(queries.topic_shape_clusters(spark, odd_dir))
    }
    assert actual.keys() == curves.keys()
    for topic, heats in curves.items():
        points = [heats[i * (len(heats) - 1) // 7] for i in range(8)]
        assert actual[topic] == pytest.approx([heat / max(points) for heat in points])


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_shapes_have_low_within_cluster_variance(spark, sample_dir, tmp_path, scale):
    pdf = shapes.cluster_shapes(
        read_items(spark, sample_dir(scale)), tmp_path
    ).toPandas()
    points = np.stack(pdf["shape"])
    assignments = pdf.cluster.to_numpy()
    centroids = np.stack(
        [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    within_sse = ((points - centroids[assignments]) ** 2).sum()
    total_sse = points.var(axis=0).sum() * len(points)
    assert within_sse <= 0.6 * total_sse
    saved_clusters = values(load_table(spark, tmp_path / "clusters"))
    assert np.allclose([shape for _, shape, _ in saved_clusters], centroids)


def test_themes_separate_unrelated_vocabularies(spark):
    rng = random.Random(1)
    subjects = ["sport", "food", "music"]
    titles = {
        " ".join(f"{subject}_{n}" for n in rng.sample(range(25), 4)) + " good"
        for subject in subjects * 150
    }
    rows = [(title,) for title in [*sorted(titles), "?"]]
    assigned_df = themes.assign_themes(create_df(spark, rows, "title string"), 3)
    actual = {
        (title.partition("_")[0], theme, name)
        for title, theme, name in values(assigned_df)
    }
    assert sorted(theme for _, theme, _ in actual) == [themes.NO_THEME, 0, 1, 2]
    assert all(
        term.startswith(subject) for subject, _, name in actual for term in name.split()
    )


def test_themes_separate_subjects_that_share_terms(spark):
    rng = random.Random(2)
    # Each subject shares 10 of its 40 terms with each adjacent subject; all use the filler words.
    terms = [
        [f"t{(30 * subject + n) % 120}" for n in range(40)] for subject in range(4)
    ]
    subject_by_title = {
        " ".join([*rng.sample(terms[subject], 6), filler]): subject
        for subject in range(4)
        for filler in ["today", "new", "video"] * 100
    }
    assigned_df = themes.assign_themes(
        create_df(spark, [*zip(subject_by_title)], "title string"), 4
    )
    pair_counts = Counter(
        (subject_by_title[title], theme)
        for title, theme in values(assigned_df, "title", "theme")
    )
    matches = dict(pair_counts.most_common(4))
    assert {theme for _, theme in matches} == {0, 1, 2, 3}
    assert sum(matches.values()) > 0.9 * len(subject_by_title)


def test_rare_term_titles_get_a_theme_with_large_vocabulary(spark):
    common_titles = [
        " ".join(f"t{n}" for n in range(start, start + 30))
        for start in range(0, 21_000, 6)
    ]
    rare_titles = [f"r{n}" for n in range(20)]
    assigned_df = themes.assign_themes(
        create_df(spark, [*zip(common_titles + rare_titles)], "title string"), 3
    )
    assert assigned_df.where(F.col("theme") == themes.NO_THEME).isEmpty()


def test_term_vectorizer_matches_vector_slicer(spark):
    titles_df = create_df(
        spark, [("a b",), ("b c a",), ("d",), ("",), ("e b",)], "title string"
    )
    df = titles_df.withColumn("terms", F.array_remove(F.split("title", " "), ""))
    vectorizer = fit_term_vectorizer(df, "terms", 1024, F.lit(1), negligible=1)
    hasher, slicer = vectorizer.stages
    reference_slicer = VectorSlicer(
        inputCol="buckets", outputCol="features", indices=slicer.getIndices()
    )
    assert (
        vectorizer.transform(df).collect()
        == reference_slicer.transform(hasher.transform(df)).collect()
    )


def test_theme_weights_count_each_term_occurrence_once(spark, tmp_path):
    titles = [" ".join(f"t{n}" for n in range(length)) for length in range(1, 40)]
    path = f"{tmp_path}/model"
    themes.assign_themes(
        create_df(spark, [*zip(titles)], "title string"), 3, 1, path, iterations=2
    )
    term_counts = [
        sum(weights) - 1 for (weights,) in values(load_table(spark, path), "weights")
    ]
    assert sorted(term_counts) == pytest.approx(list(range(1, 40)))


def test_theme_weights_are_independent_of_partitioning(spark):
    def fit(num_partitions):
        dimensions = F.expr("sequence(int(id % 17), int(id % 17 + id % 11))").alias(
            "dimensions"
        )
        titles_df = spark.range(200, numPartitions=num_partitions).select(dimensions)
        return dirichlet.fit_weights(titles_df, 27, 3, 3, [1, 2])

    assert np.allclose(fit(1), fit(3))


def test_gamma_functions_match_the_standard_library():
    points = np.array([0.01, 1 / 12, 1, 2.5, 40, 1000])
    derivatives = [
        (math.lgamma(1.00001 * x) - math.lgamma(0.99999 * x)) / (2e-5 * x)
        for x in points
    ]
    assert dirichlet._log_gamma(points) == pytest.approx(
        [*map(math.lgamma, points)], abs=1e-6
    )
    assert dirichlet._digamma(points) == pytest.approx(derivatives, abs=1e-6)


def test_classifier_learns_from_all_terms_and_logs_non_convergence(spark, caplog):
    rows = [(f"t{n}", ["NEGATIVE", "POSITIVE"][n % 2]) for n in range(1500)]
    judgements_df = create_df(spark, rows * 10, "title string, human_label string")
    pdf = sentiment.classify(
        judgements_df, sentiment.train_classifier(judgements_df)
    ).toPandas()
    assert label_accuracy(pdf, "model_label") > 0.98
    sentiment.train_classifier(judgements_df, iterations=1)
    assert "has not converged in 1 iterations" in caplog.text


def test_themes_account_for_every_reading(spark, odd_dir):
    total_readings = (
        queries.title_themes(spark, odd_dir).select(F.sum("readings")).first()[0]
    )
    assert total_readings == readings(read_table(spark, odd_dir, "trend_items")).count()


def test_segmentation_selects_most_probable_path(spark):
    weights = [(character, -5) for character in "研究生命起源"]
    weights += [("研究", -3), ("研究生", -4), ("生命", -3), ("起源", -3)]
    words_df = create_df(spark, weights, "word string, weight int")
    titles_df = create_df(
        spark, [("研究生命起源",), ("研究生, x 起 源了",), ("none",)], "title string"
    )
    assert values(segmentation.segment(titles_df, words_df)) == [
        ("研究生, x 起 源了", ["研究生", "起", "源", "了"]),
        ("研究生命起源", ["研究", "生命", "起源"]),
    ]


def test_segmentation_preserves_all_cjk_characters(spark, odd_dir):
    for title, words in values(
        queries.title_word_segmentation(spark, odd_dir), "title", "words"
    ):
        assert "".join(words) == "".join(c for c in title if 0x4E00 <= ord(c) <= 0x9FFF)


def test_segmented_labels_beat_keyword_baseline(spark, sample_dir, tmp_path):
    judgements_df = filter_valid_judgements(
        read_table(spark, sample_dir(0.1), "title_labels")
    )
    rescored_df = segmentation.rescore_segmented(judgements_df, tmp_path)
    changed_df = judgements_df.join(rescored_df.where("changed"), "title")
    pdf = changed_df.withColumn(
        "keyword_label", score_to_label(F.col("keyword_score"))
    ).toPandas()
    assert label_accuracy(pdf, "segmented_label") > label_accuracy(pdf, "keyword_label")
