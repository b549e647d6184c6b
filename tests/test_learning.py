"""Tests that evaluate models on held-out data or against reference solutions and check for data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from skyledger.learning import conditions, effects, forecasts, queries
from skyledger.models.readings import read_readings
from skyledger.schemas import RECORDS_SCHEMA
from skyledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql, tuples
from tests.rows import at, make_observation, record, write_tables

READINGS_SUBQUERY = f"({load_statement('readings')})"
CUTOFF = queries.READINGS_CUTOFF


def collect_validated_predictions(
    predictions_df, data_dir: str, expected_sql: str
) -> pd.DataFrame:
    """Collect predictions to pandas, asserting the last column has no nulls and the rest match the reference SQL."""
    table = predictions_df.toArrow()
    assert_same_rows(
        [row[:-1] for row in tuples(table)], tuples(run_sql(data_dir, expected_sql))
    )
    assert table.columns[-1].null_count == 0
    return table.to_pandas()


def mean_absolute_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted.astype(float) - actual.astype(float)).abs().mean()


def test_next_day_model_beats_persistence_baseline(spark, data_dir):
    expected_sql = f"""
        WITH means AS ({load_statement("daily_means")})
        SELECT a.city_name, a.observation_date + 1, a.mean_celsius, b.mean_celsius
        FROM means AS a
        LEFT JOIN means AS b ON b.city_name = a.city_name AND b.observation_date = a.observation_date + 1
        WHERE a.observation_date + 1 >= '{CUTOFF}'
    """
    scored = collect_validated_predictions(
        queries.learn_next_day_temperature(spark, data_dir), data_dir, expected_sql
    )
    actual = scored.actual_celsius
    assert mean_absolute_error(
        scored.predicted_celsius, actual
    ) <= 0.8 * mean_absolute_error(scored.previous_celsius, actual)


def test_precipitation_model_beats_base_rate(spark, data_dir):
    labels_sql = f"""
        WITH series AS (FROM {READINGS_SUBQUERY} WHERE precipitation IS NOT NULL)
        SELECT a.city_name, a.observation_time, a.precipitation > 0 AS wet FROM series AS a
        JOIN series AS b ON b.city_name = a.city_name AND b.observation_time = a.observation_time - INTERVAL 1 HOUR
    """
    predictions_df = queries.learn_precipitation_probability(spark, data_dir)
    scored = collect_validated_predictions(
        predictions_df,
        data_dir,
        f"FROM ({labels_sql}) WHERE observation_time >= '{CUTOFF}'",
    )
    base_rate_sql = (
        f"SELECT avg(wet::INT) FROM ({labels_sql}) WHERE observation_time < '{CUTOFF}'"
    )
    ((base_rate,),) = tuples(run_sql(data_dir, base_rate_sql))
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability - scored.is_wet) ** 2).mean() <= 0.7 * (
        (base_rate - scored.is_wet) ** 2
    ).mean()


def test_condition_model_beats_majority_class_baseline(spark, data_dir):
    expected_sql = f"""
        SELECT city_name, observation_time, coalesce(label, 'Indéterminé')
        FROM {READINGS_SUBQUERY} LEFT JOIN ({load_statement("condition_labels")}) USING (weather_code)
        WHERE label IS NULL OR observation_date >= '{CUTOFF}'
    """
    scored = collect_validated_predictions(
        queries.learn_missing_condition(spark, data_dir), data_dir, expected_sql
    )
    labeled = scored[scored.label != "Indéterminé"]
    assert "Indéterminé" not in set(scored.predicted_label)
    assert (labeled.predicted_label != labeled.label).sum() <= 0.7 * (
        labeled.label != labeled.label.mode()[0]
    ).sum()


@pytest.mark.parametrize(
    ("model", "withheld", "unaffected", "prediction"),
    [
        (
            forecasts.next_day_temperature,
            "temperature_celsius",
            f"target_date = '{CUTOFF}'",
            "predicted_celsius",
        ),
        (
            forecasts.precipitation_probability,
            "precipitation",
            f"observation_time = '{CUTOFF}'",
            "probability",
        ),
        (conditions.predicted_conditions, "weather_code", "true", "predicted_label"),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, awkward_dir, model, withheld, unaffected, prediction
):
    readings_df = read_readings(spark, awkward_dir)
    perturbed_df = readings_df.withColumn(
        withheld, col(withheld) + (col("observation_date") >= CUTOFF).cast("tinyint")
    )
    original_predictions, perturbed_predictions = (
        model(df, CUTOFF).where(unaffected) for df in (readings_df, perturbed_df)
    )
    columns = [*original_predictions.columns[:2], prediction]
    assert not original_predictions.isEmpty()
    assert_same_rows(
        original_predictions.select(*columns), perturbed_predictions.select(*columns)
    )


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    measures = ("celsius", "relative_humidity_2m", "precipitation", "wind_speed_10m")
    mean_exprs = ", ".join(
        f"(round(avg({name} * 100)) / 100)::DECIMAL(5, 2)" for name in measures
    )
    expected_sql = f"FROM (SELECT city_name, {mean_exprs} FROM {READINGS_SUBQUERY} GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL"
    cities = collect_validated_predictions(
        queries.learn_climate_groups(spark, data_dir), data_dir, expected_sql
    )
    features = cities.filter(like="mean_").astype(float).to_numpy()
    clusters = cities.climate_group.to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == clusters
    ).mean() >= 0.95
    assert ((scaled_features - centroids[clusters]) ** 2).sum() <= 0.6 * (
        scaled_features**2
    ).sum()


def test_apparent_temperature_regression_matches_numpy_least_squares(spark, any_dir):
    measures = "COLUMNS(['celsius', 'relative_humidity_2m', 'wind_speed_10m', 'apparent_temperature'])::DOUBLE"
    readings = (
        run_sql(
            any_dir, f"SELECT country, 1 AS one, {measures} FROM {READINGS_SUBQUERY}"
        )
        .to_pandas()
        .dropna()
    )
    expected = []
    for country, rows in readings.groupby("country"):
        if len(rows) >= 100:
            design_matrix = rows[
                ["one", "celsius", "relative_humidity_2m", "wind_speed_10m"]
            ]
            coefficients, (squared_error,), *_ = np.linalg.lstsq(
                design_matrix, rows.apparent_temperature
            )
            expected.append(
                (country, len(rows), *coefficients, np.sqrt(squared_error / len(rows)))
            )
    assert_same_rows(queries.fit_apparent_temperature(spark, any_dir), expected)


def test_regression_returns_nulls_for_collinear_features(spark, tmp_path):
    rows = [
        make_observation(observation_time=at(n), relative_humidity_2m=n % 7)
        | {"temperature_2m": n / 10, "wind_speed_10m": 3 * n / 10}
        for n in range(100)
    ]
    fits_df = queries.fit_apparent_temperature(
        spark, write_tables(tmp_path, weather_observations=rows)
    )
    assert tuples(fits_df) == [("Nordia", 100, None, None, None, None, None)]


def assert_effects_are_least_squares(fitted_df, data_dir: str):
    daily_means_sql = f"""
        SELECT country, city_name, observation_date, (round(avg(celsius * 100)) / 100)::DECIMAL(5, 2)
        FROM {READINGS_SUBQUERY} WHERE celsius IS NOT NULL GROUP BY ALL
    """
    table = fitted_df.toArrow()
    assert_same_rows(
        [row[:4] for row in tuples(table)], tuples(run_sql(data_dir, daily_means_sql))
    )
    for _, rows in table.to_pandas().groupby("country"):
        design_matrix = pd.get_dummies(
            rows[["city_name", "observation_date"]], dtype=float
        )
        observed = rows.mean_celsius.astype(float)
        expected_fit = design_matrix @ np.linalg.lstsq(design_matrix, observed)[0]
        assert np.allclose(rows.fitted_celsius, expected_fit, atol=1e-6)
        assert np.allclose(rows.residual_celsius, observed - expected_fit, atol=1e-6)


def test_fixed_effects_match_numpy_least_squares(spark, any_dir):
    assert_effects_are_least_squares(
        queries.city_and_day_effects(spark, any_dir), any_dir
    )


def test_fixed_effects_are_exact_across_shards_with_minimal_date_overlap(
    spark, tmp_path
):
    rng = random.Random(0)
    day_ranges = [range(start, start + 3) for start in range(80)] + [
        range(200, 204),
        range(202, 209),
        [300],
        [5],
    ]
    rows = [
        make_observation(
            city_name=f"Town {city_index}",
            observation_time=at(24 * day),
            temperature_2m=rng.randint(-30, 30),
        )
        for city_index, days in enumerate(day_ranges)
        for day in days
    ]
    input_dir = write_tables(tmp_path, weather_observations=rows)
    fitted_df = effects.fit_city_and_day_effects(
        read_readings(spark, input_dir), days_per_shard=50
    )
    assert_effects_are_least_squares(fitted_df, input_dir)


def test_injected_anomalies_rank_highest_within_each_city(spark, tmp_path):
    rng = random.Random(0)
    anomalies = {
        ("Avel", 7): {"temperature_2m": 25},
        ("Avel", 9): {"surface_pressure": 990},
        ("Borne", 3): {"relative_humidity_2m": 5},
    }
    rows = [
        make_observation(
            city_name=name,
            observation_time=at(24 * day + hour),
            apparent_temperature=None,
        )
        | {
            "temperature_2m": round(rng.gauss(mean_temperature, 1), 2),
            **anomalies.get((name, day), {}),
        }
        for name, mean_temperature in (("Avel", 0), ("Borne", 25))
        for day in range(30)
        for hour in range(24)
    ]
    rows.append({"city_name": "Muet", "observation_time": at(0)})
    ranked_df = queries.learn_unusual_days(
        spark, write_tables(tmp_path, weather_observations=rows)
    )
    assert ranked_df.count() == 61
    assert_same_rows(
        ranked_df.where("score > 2 OR score IS NULL").select(
            "city_name", "position", "observation_date", "leading_trait"
        ),
        [
            ("Avel", 1, date(2025, 1, 8), "temperature"),
            ("Avel", 2, date(2025, 1, 10), "pressure"),
            ("Borne", 1, date(2025, 1, 4), "humidity"),
            ("Muet", 1, date(2025, 1, 1), None),
        ],
    )
