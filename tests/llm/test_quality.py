"""Evaluate the quality classifier on held-out labels and test its components."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hazelake.llm import network, quality, queries, word_vectors
from tests.builders import make_df, values
from tests.llm.corpus import (
    create_documents_df,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(read_stored_rows(folder, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(read_stored_rows(folder, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    score_label_pairs = [(row.score, labels[row.doc_id]) for row in held_out_rows]
    scores, true_labels = np.array(score_label_pairs).T
    assert (scores[true_labels == 1] >= 0.3).mean() >= 0.99
    assert (scores[true_labels == 0] < 0.3).mean() >= 0.9
    assert abs(scores.mean() - true_labels.mean()) < 0.015


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels_df, documents_df = (
        queries.read_table(spark, sample, name) for name in ("labels", "documents")
    )
    flipped_label = when(
        F.crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("quality")
    )
    labels_df.withColumn(
        "quality", flipped_label.otherwise(labels_df.quality)
    ).write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model = queries.train_quality_model(documents_df, sample)
    flipped_model = queries.train_quality_model(
        documents_df.repartition(5), str(tmp_path)
    )
    assert np.array_equal(baseline_model.vectors, flipped_model.vectors)
    assert np.array_equal(
        baseline_model.network.hidden_weights, flipped_model.network.hidden_weights
    )


def test_words_in_same_context_have_similar_vectors(spark):
    lines = [
        b"my cat sleeps",
        b"my dog sleeps",
        b"buy pills now",
        b"the sun sets",
        b"a b c d e f",
    ]
    vectors = word_vectors.fit_word_vectors(make_df(spark, "text binary", zip(lines)))
    cat, dog, pills = vectors[
        word_vectors.split_words(b"cat dog pills", len(vectors))[0]
    ]
    assert cat @ dog > 0.4 > cat @ pills


def test_words_split_by_character_class_and_hash_independently_of_position():
    hash_buckets, shapes = word_vectors.split_words(
        "Été ab12,ab12!!\nBA AB ab".encode(), 1 << 15
    )
    assert list(shapes) == [1, 5, 8, 5, 9, 10, 2, 2, 1]
    assert hash_buckets[1] == hash_buckets[3] and len(set(hash_buckets)) == 8


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    model = network.fit_network(points[:2000], labels[:2000], units=16, seed=0)
    assert ((model.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_reloaded_model_scores_full_text_of_edge_case_rows(spark, tmp_path):
    rng = Random(0)
    texts = [
        generate_text(rng, 80).replace(" ", " $$$ " if i % 2 else " ")
        for i in range(200)
    ]
    labels = [(i, 1 - i % 2) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    train_df = create_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    quality.fit(train_df, make_df(spark, LABEL_SCHEMA, labels), max_examples=150).save(
        spark, str(tmp_path / "model")
    )
    model = quality.QualityModel.load(spark, str(tmp_path / "model"))

    clean_text = generate_text(rng, 80)
    rows = [
        *enumerate(edge_case_texts()),
        (20, clean_text),
        (20, clean_text),
        (None, clean_text + 20 * texts[1]),
    ]
    documents_df = create_documents_df(spark, rows)
    scores = [
        score
        for _, score in values(
            quality.with_scores(documents_df, model), "doc_id", "score"
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-3] == scores[-2] > 0.7 > 0.3 > scores[-1]
    filtered_df = quality.drop_low_quality(
        documents_df.filter("nvl(doc_id, 20) = 20"), model, 0.3
    )
    assert filtered_df.columns == documents_df.columns and values(
        filtered_df, "doc_id", "score"
    ) == 2 * [(20, "extra")]


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    documents_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    model = quality.fit(documents_df, make_df(spark, LABEL_SCHEMA, labels))
    assert values(quality.with_scores(documents_df, model), "score") == [
        expected,
        expected,
    ]
