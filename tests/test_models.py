"""Tests for geographic segmentation, the country classifier and anomaly scoring."""

from collections import Counter

import numpy as np
import pytest

from starloom.jobs.countries import CountryModel, with_formats
from starloom.jobs.segments import GeoSegments
from starloom.model import LOCATION
from starloom.operators.kmeans import AXES, grid_summary
from starloom.operators.places import filter_valid_coordinates
from starloom.plans.analytics.queries import country_from_formats, geo_segments
from starloom.plans.responses.queries import anomalous_profiles
from starloom.reports.anomalies import score_profiles
from starloom.sources.dataset import Dataset
from tests.feed import bag, make_df, profile, record, make_response, responses
from tests.sql import fetch_sql_rows


def to_unit_vectors(latitudes, longitudes):
    phi = np.radians(latitudes)
    lam = np.radians(longitudes)
    return np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )


@pytest.mark.parametrize("dataset", ["sample_data", "larger_sample_data", "odd_data"])
def test_segments_have_low_inertia_and_correct_centroids(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    locations = filter_valid_coordinates(Dataset(spark, data).read(LOCATION))
    rows = geo_segments(spark, data).join(locations, "location_id", "full").toPandas()
    points = to_unit_vectors(rows.latitude, rows.longitude)
    segment_ids, labels, sizes = np.unique(
        rows.segment, return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [points[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]

    assert set(segment_ids) <= set(range(20))
    assert (rows.segment_size == sizes[labels]).all()
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    assert np.allclose(
        to_unit_vectors(rows.centre_latitude, rows.centre_longitude),
        unit_centroids[labels],
        atol=1e-6,
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_are_independent_of_partitioning(spark, sample_data, tmp_path):
    locations = Dataset(spark, sample_data).read(LOCATION).repartition(5)
    segments = GeoSegments(spark, str(tmp_path))
    segments.learn(locations)
    assert bag(segments.assign(locations)) == bag(geo_segments(spark, sample_data))


def test_segment_can_span_antimeridian(spark, tmp_path):
    rows = [
        record(n, coordinates_longitude=text)
        for n, text in enumerate(["179.9", "-179.9", "180", "0", "NaN"])
    ]
    locations = make_df(spark, rows, LOCATION.schema)
    segments = GeoSegments(spark, str(tmp_path))
    segments.learn(locations, segments=2)
    assert bag(
        segments.assign(locations), "segment_size", "round(abs(centre_longitude))"
    ) == {(3, 180): 3, (1, 0): 1}


@pytest.mark.parametrize("dataset", ["sample_data", "larger_sample_data"])
def test_country_model_beats_majority_baseline_on_held_out_users(
    spark, request, dataset
):
    data = request.getfixturevalue(dataset)
    users = country_from_formats(spark, data).collect()
    held_out = [user for user in users if user.data_split == "test"]
    accuracy = np.mean([user.predicted_country == user.country for user in held_out])
    baseline_accuracy = max(Counter(user.country for user in held_out).values()) / len(
        held_out
    )
    assert accuracy >= baseline_accuracy + 0.4
    assert {user.predicted_country for user in users} <= {
        user.country for user in users if user.data_split == "train"
    }
    assert all(0 <= user.confidence <= 1 for user in users)
    countries = Counter((user.user_id, user.country) for user in users)
    assert countries == Counter(
        fetch_sql_rows(data, "SELECT user_id, country FROM stored_profiles")
    )


def test_country_model_handles_null_and_unseen_formats(spark, tmp_path):
    def make_features(*rows):
        return with_formats(
            spark.createDataFrame(
                rows, "country string, postcode string, phone string, cell string"
            )
        )

    model = CountryModel(spark, str(tmp_path))
    unlabelled = make_features((None, "Z9", None, None), (None, "?", "?", "?"))
    model.train(unlabelled)
    assert bag(model.predict(unlabelled), "predicted_country", "confidence") == {
        (None, None): 2
    }
    model.train(
        make_features(
            ("A", "11", "1-1", "1"), ("A", "22", "2-2", "2"), ("B", "B1", None, None)
        )
    )
    assert set(bag(model.predict(unlabelled), "postcode", "predicted_country")) == {
        ("Z9", "B"),
        ("?", "A"),
    }


def test_each_anomaly_is_flagged_with_matching_reason(spark):
    anomalies = {
        "age_contradicts_birth_date": {"age": 70},
        "implausible_age": {"age": 124, "dob": "1900-05-17T00:15:00.000Z"},
        "unreadable_birth_date": {"dob": "17/05/1990"},
        "future_date": {"registered_date": "2031-01-01T00:00:00.000Z"},
        "registered_before_birth": {"registered_date": "1980-01-01T00:00:00.000Z"},
        "far_from_city": {"coordinates_latitude": "-30"},
        "digest_mismatch": {"md5": "0" * 32},
        "blank_text": {"cell": "  "},
        "text_too_long": {"gender": "x" * 11},
    }
    normal = [profile(n, coordinates_latitude=f"48.{n}") for n in range(10)]
    anomalous = [
        profile(user_id=name, **overrides) for name, overrides in anomalies.items()
    ]
    raw_responses = responses(
        spark,
        *(
            make_response(n, content)
            for n, content in enumerate([*normal, *anomalous, "<html>"])
        ),
    )
    scores = score_profiles(raw_responses)
    assert bag(scores.where("anomaly_score = 0"), "reasons") == {None: len(normal)}
    assert bag(scores.where("anomaly_score > 0"), "user_id", "reasons") == {
        (name, name): 1 for name in anomalies
    }


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data"])
def test_every_valid_profile_gets_one_score(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    scores = bag(
        anomalous_profiles(spark, data), "response_id", "anomaly_score BETWEEN 0 AND 1"
    )
    assert scores == Counter(
        fetch_sql_rows(data, "SELECT response_id, true FROM valid_records")
    )


@pytest.mark.parametrize(
    "query", [geo_segments, country_from_formats, anomalous_profiles]
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_country_model_handles_high_cardinality_labels(spark, tmp_path):
    postcode = "translate(bin(id), '01', 'A9') AS postcode"
    examples = with_formats(
        spark.range(1100).selectExpr(
            "string(id) AS country", postcode, "'' AS phone", "'' AS cell"
        )
    )
    model = CountryModel(spark, str(tmp_path))
    model.train(examples)
    assert bag(model.predict(examples), "predicted_country = country") == {True: 1100}


def test_grid_summary_caps_cell_count_without_dropping_points(spark):
    points = spark.range(50_000).selectExpr(
        *(f"bigint(hash(id, '{axis}')) AS {axis}" for axis in AXES)
    )
    cells = grid_summary(points)
    assert len(cells) <= 20_000 and cells[:, 0].sum() == 50_000
