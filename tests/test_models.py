"""Tests that evaluate the models on held-out data or against a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from birthroll.plans.models import jobs as models
from birthroll.plans.models import sex_from_spelling, state_tastes
from birthroll.plans.models.generations import reseed_empty_clusters
from birthroll.plans.models.similar_trends import (
    SearchConfig,
    find_nearest_series,
    build_trend_series,
)
from birthroll.session import local_table
from birthroll.sources.store import TableStore
from birthroll.sources.tables import scan_star
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    task_metrics,
    write_tables,
)

NAME_KEY = ["nm_label", "sex_code"]
BIRTHS_FROM_CLAUSE = "registries JOIN first_names USING (nm_code) WHERE total > 0"


def build_birth_profiles(data_dir: str, period_expr: str) -> pd.DataFrame:
    """Pivot birth counts to one row per name and sex, with one column per period."""
    sql = f"SELECT nm_label, sex_code, {period_expr} AS period, total::DOUBLE AS total FROM {BIRTHS_FROM_CLAUSE}"
    facts = run_sql(data_dir, sql).to_pandas()
    return facts.pivot_table("total", NAME_KEY, "period", "sum", fill_value=0)


def mean_squared_log_error(estimate: pd.Series, actual: pd.Series) -> float:
    return ((np.log1p(estimate) - np.log1p(actual)) ** 2).mean()


def write_with_modified_facts(data_dir, transform_row) -> str:
    tables = make_edge_case_tables()
    return write_tables(
        data_dir,
        **{**tables, "registries": list(map(transform_row, tables["registries"]))},
    )


def compute_hit_rate(neighbors: pd.DataFrame, data_dir: str) -> float:
    series = build_birth_profiles(data_dir, "yob")
    series = series[(series > 0).sum(axis=1) >= 10]
    unit_vectors = series.div(np.linalg.norm(series, axis=1), axis=0)
    hits = 0
    for (label, sex), profile in unit_vectors.iterrows():
        similarities = (unit_vectors.xs(sex, level="sex_code") @ profile).drop(label)
        matches = neighbors[(neighbors.nm_label == label) & (neighbors.sex_code == sex)]
        assert (
            matches.other_label.nunique() == len(matches) == min(5, len(similarities))
        )
        assert np.allclose(
            matches.similarity, similarities[matches.other_label], rtol=0, atol=1e-12
        )
        hits += (matches.similarity >= similarities.nlargest(5).min() - 1e-9).sum()
    return hits / len(neighbors)


def test_similar_trends_are_exact_for_few_series(spark, awkward_data):
    assert (
        compute_hit_rate(
            models.similar_trend_names(spark, awkward_data).toPandas(), awkward_data
        )
        == 1
    )


def test_similar_trends_maintain_recall_with_small_blocks(spark, medium_data):
    series = build_trend_series(scan_star(spark, medium_data), min_years=10)
    neighbors = find_nearest_series(series, SearchConfig(block_size=32))
    assert compute_hit_rate(neighbors.toPandas(), medium_data) >= 0.95


def test_falls_back_to_exact_search_when_recall_target_is_missed(spark, awkward_data):
    series = build_trend_series(scan_star(spark, awkward_data), min_years=10)
    neighbors = find_nearest_series(
        series, SearchConfig(recall=1.1, block_size=6, passes=1)
    )
    assert compute_hit_rate(neighbors.toPandas(), awkward_data) == 1


def test_search_pass_has_bounded_shuffle_bytes_per_yearly_count(spark, tmp_path):
    entry_expr = "named_struct('at', yob, 'value', 5 + pmod(xxhash64(id, yob), 100))"
    by_year_expr = f"transform(sequence(1900, 1999), yob -> {entry_expr}) AS by_year"
    series = spark.range(1000).selectExpr(
        "string(id) AS nm_label", "'F' AS sex_code", by_year_expr
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert (
            find_nearest_series(series, SearchConfig(recall=0, block_size=50)).count()
            == 5000
        )
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 20 * 1000 * 100


def test_similar_trends_are_independent_of_partition_boundaries(
    spark, awkward_data, request
):
    series = build_trend_series(scan_star(spark, awkward_data), min_years=10)
    config = SearchConfig(recall=0, block_size=6)
    single_task_rows = to_sorted_rows(
        find_nearest_series(series, config).drop("other_label")
    )
    request.getfixturevalue("many_tasks")
    assert_same_rows(
        find_nearest_series(series, config).drop("other_label"), single_task_rows
    )


def test_identical_series_are_nearest_neighbors(spark, tmp_path):
    series = [[5] * 10] * 300 + [
        [5 + code * year for year in range(10)] for code in range(1, 4)
    ]
    facts = [
        (code, "F" if code < 301 else "M", 2000 + year, None, total)
        for code, yearly_totals in enumerate(series)
        for year, total in enumerate(yearly_totals)
    ]
    names = [(code, f"N{code}") for code in range(len(series))]
    data_dir = write_tables(tmp_path, first_names=names, registries=facts)
    assert (
        compute_hit_rate(
            models.similar_trend_names(spark, data_dir).toPandas(), data_dir
        )
        == 1
    )


def test_sex_model_generalizes_to_unseen_names(spark, medium_data, tmp_path):
    predictions = models.predict_sex_from_spelling(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    margin_expr = "sum(CASE sex_code WHEN 'F' THEN total WHEN 'M' THEN -total END)"
    majority_sex_sql = f"SELECT nm_label, if({margin_expr} > 0, 'F', 'M') FROM {BIRTHS_FROM_CLAUSE} GROUP BY 1 HAVING {margin_expr} <> 0"
    assert_same_rows(
        zip(predictions.nm_label, predictions.actual_sex),
        run_sql(medium_data, majority_sex_sql),
    )
    assert ((predictions.p_female >= 0.5) == (predictions.predicted_sex == "F")).all()
    error_rate = (predictions.predicted_sex != predictions.actual_sex).mean()
    baseline_error_rate = predictions.actual_sex.value_counts(normalize=True).min()
    assert error_rate < 0.4 * baseline_error_rate

    store = TableStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("accuracy"),
        [(len(predictions), 1 - error_rate, 1 - baseline_error_rate)],
    )
    saved_model = PipelineModel.load(f"{store.root}/{store.properties['sex_model']}")
    unseen_names = local_table(spark, [("Qwopette",), ("Qwopard",)], "nm_label string")
    unseen_predictions = sex_from_spelling.predict(saved_model, unseen_names).select(
        "nm_label", "predicted_sex"
    )
    assert to_sorted_rows(unseen_predictions) == [("Qwopard", "M"), ("Qwopette", "F")]


def test_sex_model_converges_using_only_input_names(spark, small_data):
    names = sex_from_spelling.get_majority_sex(scan_star(spark, small_data))
    summary = sex_from_spelling.train(names, folds=1)[0].stages[-1].summary
    *_, previous_loss, final_loss = summary.objectiveHistory
    assert previous_loss - final_loss < 1e-5 * final_loss
    assert summary.predictions.count() == names.count()


def test_training_partitions_are_capped_at_default_parallelism(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(sex_from_spelling, "_NAMES_PER_TASK", 2)
    rows = [
        (f"N{i}{suffix}", sex)
        for i in range(20)
        for suffix, sex in [("a", "F"), ("o", "M")]
    ]
    names = local_table(spark, rows, "nm_label string, actual_sex string")
    training_predictions = (
        sex_from_spelling.train(names, folds=1)[0].stages[-1].summary.predictions
    )
    assert training_predictions.count() == len(rows)
    assert (
        training_predictions.rdd.getNumPartitions()
        <= spark.sparkContext.defaultParallelism
    )


def test_sex_model_trained_on_single_class_predicts_that_class(spark, tmp_path):
    names = local_table(
        spark, [("Ada", "F"), ("Eva", "F")], "nm_label string, actual_sex string"
    )
    model, held_out = sex_from_spelling.train(names, folds=2)
    assert [row.predicted_sex for row in held_out.collect()] == ["F", "F"]
    model.save(f"{tmp_path}/model")
    unseen_names = local_table(spark, [("Bob",)], "nm_label string")
    predictions = sex_from_spelling.predict(
        PipelineModel.load(f"{tmp_path}/model"), unseen_names
    )
    assert to_sorted_rows(predictions) == [("Bob", 0.75, "F")]


def test_sex_prediction_has_no_target_leakage(spark, tmp_path):
    labels = ["Ada", "Eva", "Mia", "Bob", "Rob", "", "A"]
    probabilities = []
    for sexes in ("FFFMMMF", "MFFMMMF"):
        facts = [(code, sex, 2000, None, 5) for code, sex in enumerate(sexes)]
        data_dir = write_tables(
            tmp_path / sexes, first_names=list(enumerate(labels)), registries=facts
        )
        predictions = models.predict_sex_from_spelling(spark, data_dir, folds=2)
        probabilities.append(predictions.where("nm_label = 'Ada'").first().p_female)
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_forecasts_outperform_previous_year_baseline(spark, medium_data, tmp_path):
    forecasts = models.forecast_name_counts(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    series = build_birth_profiles(medium_data, "yob")
    latest_year = series.columns.max()
    active_series = series[series[latest_year - 1] > 0].astype(int)
    assert_same_rows(
        forecasts.drop(columns="forecast").itertuples(index=False),
        [
            (*key, latest_year, row[latest_year - 1], row[latest_year])
            for key, row in active_series.iterrows()
        ],
    )
    error = mean_squared_log_error(forecasts.forecast, forecasts.actual_total)
    baseline_error = mean_squared_log_error(
        forecasts.previous_total, forecasts.actual_total
    )
    assert error < 0.8 * baseline_error

    store = TableStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("forecast_errors"), [(len(forecasts), error, baseline_error)]
    )
    forecasts_per_year = (
        store.read("outlook").where("forecast >= 0").groupBy("yob").count()
    )
    assert to_sorted_rows(forecasts_per_year) == [
        (latest_year + 1, (series[latest_year] > 0).sum())
    ]


def test_holdout_year_does_not_leak_into_forecast(spark, awkward_data, tmp_path):
    modified_dir = write_with_modified_facts(
        tmp_path, lambda row: (*row[:4], 999) if row[2] == 2003 else row
    )
    before, after = (
        models.forecast_name_counts(spark, data_dir).drop("actual_total")
        for data_dir in (awkward_data, modified_dir)
    )
    assert to_sorted_rows(before.select("yob").distinct()) == [(2003,)]
    assert_same_rows(after, before, tolerance=1e-6)


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_names_are_assigned_to_nearest_centroid(spark, tmp_path, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assignments = models.cluster_name_trends(spark, data_dir, str(tmp_path)).toPandas()
    totals = build_birth_profiles(data_dir, "floor(yob / 10)")
    assert len(assignments) == len(totals)
    assignments = assignments.set_index(NAME_KEY).loc[totals.index]
    shares = totals.div(assignments.total, axis=0)
    centroids = shares.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == list(range(8))
    assert np.allclose(shares.sum(axis=1), 1)

    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster_id],
    )
    assert (assignments.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    saved_clusters = (
        TableStore(spark, str(tmp_path))
        .read("generations")
        .orderBy("cluster_id")
        .toPandas()
    )
    assert np.allclose(np.stack(saved_clusters.mean_profile), centroids)
    assert (
        saved_clusters.n_names.tolist() == np.bincount(assignments.cluster_id).tolist()
    )


@pytest.mark.parametrize(
    ("n_clusters", "expected"), [(3, [0.5, 10, 20]), (9, [0, 1, 10, 20])]
)
def test_empty_clusters_are_reseeded(spark, n_clusters, expected):
    points = [([position], 1) for position in (0.0, 1.0, 10.0, 20.0)]
    points = local_table(spark, points, "profile array<double>, n_names bigint")
    centroids = reseed_empty_clusters(
        points, np.array([[-500.0], [0.0], [500.0]]), n_clusters
    )
    assert sorted(centroids.ravel()) == expected


def test_state_estimates_outperform_state_mean_baseline(spark, medium_data, tmp_path):
    result = models.estimate_state_counts(spark, medium_data, str(tmp_path))
    from_clause = f"{BIRTHS_FROM_CLAUSE} AND st_abbr IN (SELECT st_abbr FROM states)"
    totals_sql = f"SELECT nm_label, sex_code, st_abbr, sum(total)::BIGINT FROM {from_clause} GROUP BY ALL"
    assert_same_rows(result.drop("estimate"), run_sql(medium_data, totals_sql))
    estimates = result.toPandas()
    state_means = np.expm1(
        np.log1p(estimates.actual_total).groupby(estimates.st_abbr).transform("mean")
    )
    error = mean_squared_log_error(estimates.estimate, estimates.actual_total)
    baseline_error = mean_squared_log_error(state_means, estimates.actual_total)
    assert error < baseline_error / 3

    store = TableStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("estimate_errors"), [(len(estimates), error, baseline_error)]
    )
    star = scan_star(spark, medium_data)
    imputed = state_tastes.estimate_missing(star, store.read("taste_model"))
    assert imputed.where("estimate >= 0").count() == 51 * estimates.groupby(
        NAME_KEY
    ).ngroups - len(estimates)


def test_state_estimate_has_no_target_leakage(spark, awkward_data, tmp_path):
    (code,) = [
        code
        for code, label in make_edge_case_tables()["first_names"]
        if label == "Anna"
    ]
    modified_dir = write_with_modified_facts(
        tmp_path,
        lambda row: (*row[:4], 9999) if (row[0], row[3]) == (code, "CA") else row,
    )
    before, after = (
        models.estimate_state_counts(spark, data_dir)
        .where("nm_label = 'Anna' AND sex_code = 'F' AND st_abbr = 'CA'")
        .first()
        for data_dir in (awkward_data, modified_dir)
    )
    assert after.actual_total != before.actual_total
    assert after.estimate == pytest.approx(before.estimate)


def test_unlisted_births_estimate_recovers_known_power_law(spark, tmp_path):
    n_names = {total: int(4000 * total**-1.5) for total in range(1, 60)}
    listed_rows = [
        (f"N{k}_{i}", "F", 2000, k) for k in range(5, 60) for i in range(n_names[k])
    ]
    suppressed_counts = [k for k in range(1, 5) for _ in range(n_names[k])]
    edge_case_rows = [
        (None, "F", 2000, 5),
        ("Ada", "X", 2000, 5),
        ("Ada", "M", 2001, 900),
        *listed_rows[:500],
    ]
    data_dir = write_tables(tmp_path, national_counts=listed_rows + edge_case_rows)
    fitted, without_rare_names = sorted(
        models.estimate_unlisted_births(spark, data_dir).collect()
    )
    assert fitted.listed_names == len(listed_rows)
    assert fitted.exponent == pytest.approx(1.5, abs=0.02)
    assert fitted.unlisted_names == pytest.approx(len(suppressed_counts), rel=0.03)
    assert fitted.unlisted_births == pytest.approx(sum(suppressed_counts), rel=0.03)
    assert without_rare_names.unlisted_births == 0


def test_total_births_estimate_is_stable_across_suppression_thresholds(
    spark, medium_data, tmp_path
):
    published = to_sorted_rows(
        run_sql(medium_data, "SELECT * FROM national_counts WHERE total >= 10")
    )
    data_dir = write_tables(tmp_path, national_counts=published)
    threshold_10_fit = models.estimate_unlisted_births(
        spark, data_dir, threshold=10
    ).toPandas()
    threshold_5_fit = models.estimate_unlisted_births(spark, medium_data).toPandas()
    actual, expected = (
        (fit.listed_births + fit.unlisted_births).sum()
        - threshold_10_fit.listed_births.sum()
        for fit in (threshold_10_fit, threshold_5_fit)
    )
    assert actual == pytest.approx(expected, rel=0.3)
