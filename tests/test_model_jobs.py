"""Tests for jobs that apply stored models, checked against a double-precision reference network."""

import numpy as np
import pytest

from semblance.layout import SPLITS
from semblance.plans import models, releases, searches
from tests import brute_force
from tests.helpers import assert_same_rows, assert_same_vectors, collect_by_key, rows

NOISE_TOLERANCE = 1e-5


def first_per_class(catalogue, split, n):
    labels = catalogue.labels(split)
    ids = [
        i
        for label in range(10)
        for i in sorted(key for key in labels if labels[key] == label)[:n]
    ]
    return {image_id: catalogue.embedded(split)[image_id] for image_id in ids}


def gallery_matches(catalogue, queries):
    neighbors = brute_force.nearest(
        queries,
        first_per_class(catalogue, "train", 20),
        5,
        cosine=True,
        zero_below=NOISE_TOLERANCE,
    )
    return [
        (
            query,
            catalogue.labels("test")[query],
            rank,
            match,
            catalogue.labels("train")[match],
            distance,
        )
        for query, rank, match, distance in brute_force.to_ranked_rows(neighbors)
    ]


def test_embeddings_match_reference_and_are_identical_for_duplicate_images(
    spark, either
):
    embeddings = collect_by_key(models.embed_images(spark, either.folder), 3)
    expected = {
        (s, i, either.labels(s)[i]): vector
        for s in SPLITS
        for i, vector in either.embedded(s).items()
    }
    assert_same_vectors(embeddings, expected)
    embedding_by_pixels = {}
    for (split, image_id, _), vector in embeddings.items():
        assert (
            embedding_by_pixels.setdefault(
                bytes(either.pictures(split)[image_id]), vector
            )
            == vector
        )


def test_every_test_image_is_matched_to_the_gallery(spark, either):
    expected = gallery_matches(either, either.embedded("test"))
    assert_same_rows(
        models.match_test_to_gallery(spark, either.folder), expected, NOISE_TOLERANCE
    )


def test_gallery_report_is_sorted_and_captioned(spark, either):
    report = rows(models.inspect_gallery(spark, either.folder))
    expected = gallery_matches(either, first_per_class(either, "test", 1))
    assert_same_rows(
        [(row[1], row[0], *row[2:6]) for row in report], expected, NOISE_TOLERANCE
    )
    assert report == sorted(report)
    assert all(row[6] == f"id={row[3]} d={row[5]:.3f}" for row in report)


def test_precision_by_class(spark, either):
    neighbors = brute_force.to_id_lists(
        brute_force.nearest(
            either.embedded("test"), either.embedded("train"), 5, cosine=True
        )
    )
    expected = []
    for label in set(either.labels("test").values()):
        neighbor_lists = [
            neighbors[query]
            for query in neighbors
            if either.labels("test")[query] == label
        ]
        precision = float(
            np.mean(
                [
                    either.labels("train")[match] == label
                    for ids in neighbor_lists
                    for match in ids
                ]
            )
        )
        expected.append(
            (
                label,
                label in brute_force.TRAINED_CLASSES,
                len(neighbor_lists),
                precision,
            )
        )
    assert_same_rows(models.heldout_precision_by_class(spark, either.folder), expected)


def test_neighbor_overlap_between_two_latest_models(spark, either):
    versions = list(either.models)[-2:]
    embedding_sets = [either.embedded("train", version) for version in versions]
    old, new = (
        brute_force.to_id_lists(
            brute_force.nearest(vectors, vectors, 5, others_only=True)
        )
        for vectors in embedding_sets
    )
    expected = {
        image_id: (*versions, len({*old[image_id]} & {*new[image_id]}))
        for image_id in old
    }
    assert (
        collect_by_key(models.compare_model_versions(spark, either.folder)) == expected
    )


def test_validation_loss_of_every_version(spark, either):
    batches = brute_force.consecutive_batches(either.labels("test"), range(10))
    losses = {
        v: brute_force.mean_loss(either.embedded("test", v), either.labels("test"))
        for v in either.models
    }
    expected = [
        (version, sum(map(len, batches)), len(batches), loss)
        for version, loss in losses.items()
    ]
    assert_same_rows(models.validation_loss(spark, either.folder), expected)


def test_separation_of_trained_and_held_out_classes(spark, catalogue):
    vectors = catalogue.embedded("test")
    labels = catalogue.labels("test")
    expected = [
        (max(catalogue.models), name, *brute_force.separation(vectors, labels, classes))
        for name, classes in (
            ("trained", brute_force.TRAINED_CLASSES),
            ("held_out", (0, 4, 5)),
        )
    ]
    assert_same_rows(
        models.model_separation(spark, catalogue.folder), expected, NOISE_TOLERANCE
    )


def test_gradients_match_finite_differences(spark, awkward):
    labels = awkward.labels("train")
    images = awkward.pictures("train")
    weights = awkward.latest_model
    batches = [
        ([images[i] for i in ids], [labels[i] for i in ids])
        for ids in brute_force.consecutive_batches(labels, brute_force.TRAINED_CLASSES)
    ]
    mined_pairs = [
        brute_force.mine_pairs(brute_force.embed(weights, batch_images), classes)
        for batch_images, classes in batches
    ]

    def compute_loss(weight_overrides):
        vectors = [
            brute_force.embed(weights | weight_overrides, batch_images)
            for batch_images, _ in batches
        ]
        return np.mean(
            list(
                map(
                    brute_force.batch_loss,
                    vectors,
                    [classes for _, classes in batches],
                    mined_pairs,
                )
            )
        )

    result = collect_by_key(models.loss_gradients(spark, awkward.folder))
    rng = np.random.default_rng(0)
    step = 1e-9
    assert result.keys() == weights.keys()
    for layer, (reported_loss, norm, gradient) in result.items():
        direction = step * rng.normal(size=weights[layer].shape)
        central_diff = (
            compute_loss({layer: weights[layer] + direction})
            - compute_loss({layer: weights[layer] - direction})
        ) / 2
        assert reported_loss == pytest.approx(compute_loss({}), rel=1e-12)
        assert norm == pytest.approx(np.linalg.norm(gradient)) and norm > 0
        assert np.dot(gradient, direction.ravel()) == pytest.approx(
            central_diff, abs=1e-4 * step * norm
        )


def test_image_search_matches_brute_force(spark, either):
    neighbors = brute_force.nearest(
        either.embedded_files("test"),
        either.embedded("train"),
        5,
        zero_below=NOISE_TOLERANCE,
    )
    assert_same_rows(
        searches.search_by_picture(spark, either.folder),
        brute_force.to_ranked_rows(neighbors),
        NOISE_TOLERANCE,
    )


def test_publish_overwrites_existing_embeddings(spark, either):
    assert_same_vectors(
        collect_by_key(releases.publish_embeddings(spark, either.folder)),
        either.embedded("train"),
    )


def test_table_and_json_requests_return_same_images(spark, either):
    neighbors = brute_force.to_id_lists(
        brute_force.nearest({42: either.corpus[42]}, either.corpus, 5, others_only=True)
    )
    registry = either.table("model_versions")
    version = max(
        int(row["version"])
        for row in registry
        if row["model_name"] == "shop.vision.lookalike"
    )
    expected = [
        (
            route,
            rank,
            image_id,
            version,
            f"images/train/{image_id}.png",
            f"{heading}\nid={image_id}",
            pixels,
        )
        for route in ("table", "json")
        for rank, image_id in enumerate([42, *neighbors[42]])
        for heading, pixels in [
            (
                f"Rec #{rank}" if rank else "Input",
                either.decoded_files.get(("train", image_id)),
            )
        ]
    ]
    assert_same_rows(releases.smoke_test_inference(spark, either.folder), expected)


def test_resumed_run_matches_uninterrupted_run(spark, catalogue):
    images = {
        key[1]: delivery[2]
        for key, delivery in catalogue.deliveries[1].items()
        if key[0] == "train"
    }
    vectors = brute_force.embed_all(catalogue.latest_model, images)
    expected = brute_force.to_ranked_rows(
        brute_force.nearest(
            vectors, vectors, 5, others_only=True, zero_below=NOISE_TOLERANCE
        )
    )
    assert_same_rows(
        releases.resume_stopped_run(spark, catalogue.folder), expected, NOISE_TOLERANCE
    )
