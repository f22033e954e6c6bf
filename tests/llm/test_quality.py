import zlib

import numpy as np
from pyspark.sql import functions as F

from loadbay.llm import quality
from loadbay.llm.additive_model import fit_additive_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import (
    assert_rows,
    require_data_folder,
    get_executed_plan,
    create_df,
    collect_rows,
)

# Deliberate corruptions used to generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: "buy " * len(text.split()),
)
TEXTS = [
    (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text)
    for doc_id in range(100, 400)
    for text in [generate_text(20 + doc_id % 150, doc_id)]
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in TEXTS]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_pairwise_table_is_needed_to_learn_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 6))
    labels = (features[:, 1] * features[:, 4] > 0).astype(float)

    def compute_accuracy(model):
        return ((model.probability(features[3_000:]) > 0.5) == labels[3_000:]).mean()

    pairwise_model = fit_additive_model(features[:3_000], labels[:3_000], n_pairs=1)
    assert (1, 4) in pairwise_model.tables and compute_accuracy(pairwise_model) > 0.93
    assert (
        compute_accuracy(
            fit_additive_model(features[:3_000], labels[:3_000], n_pairs=0)
        )
        < 0.6
    )


def test_feature_table_learns_non_monotonic_shape():
    features = np.random.default_rng(2).uniform(-1, 1, (2_000, 2))
    model = fit_additive_model(
        features, (np.abs(features[:, 0]) < 0.5).astype(float), n_pairs=0
    )
    assert model.probability(
        np.array([[-0.9, 0], [0, 0], [0.9, 0], [50, 50]])
    ).round().tolist() == [0, 1, 0, 0]


def test_model_is_accurate_and_calibrated_with_label_noise():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(12_000, 5))
    true_labels = features[:, 0] + features[:, 1] ** 2 > 1
    noisy_labels = (true_labels ^ (rng.random(12_000) < 0.1)).astype(float)
    probabilities = fit_additive_model(
        features[:9_000], noisy_labels[:9_000]
    ).probability(features[9_000:])
    assert ((probabilities > 0.5) == true_labels[9_000:]).mean() > 0.94 and abs(
        probabilities.mean() - noisy_labels.mean()
    ) < 0.02


def test_held_out_recall_per_class_on_corpus(spark):
    data_dir = require_data_folder("sf0.1")
    scores_df = quality.quality_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recall_df = held_out_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert [recall > 0.98 for _, recall in collect_rows(recall_df)] == [True, True]
    assert "Exchange" not in get_executed_plan(scores_df)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [(doc_id, label ^ held_out(doc_id)) for doc_id, label in LABELS]
    scores = collect_rows(
        quality.quality_scores(
            spark, write_corpus(tmp_path / "true", TEXTS, labels=LABELS)
        )
    )
    assert_rows(
        quality.quality_scores(
            spark, write_corpus(tmp_path / "flipped", TEXTS, labels=flipped_labels)
        ),
        scores,
    )
    assert {(doc_id, predicted) for doc_id, _, _, predicted in scores} == set(LABELS)
    assert all(is_held_out == held_out(doc_id) for doc_id, is_held_out, _, _ in scores)


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS + TEXTS, clashing=["quality", "score", "features"]
    )
    edge_case_labels = [(None, 1), (1, 0), (4, None), (7, 1), (7, 1), (999, 0)]
    model = quality.fit_quality_model(
        docs_df,
        create_df(spark, LABELS + edge_case_labels, "doc_id long, quality int"),
        200,
    )
    scores = dict(collect_rows(docs_df.select("text", quality.quality_score(model))))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[EDGE_CASE_TEXTS[5][1]] > quality.MIN_SCORE
    expected = [
        row for row in collect_rows(docs_df) if scores[row[1]] >= quality.MIN_SCORE
    ]
    assert_rows(quality.filter_by_quality(docs_df, model), expected)


def test_scores_default_to_one_half_without_labels(spark, odd_corpus, empty_corpus):
    expected = [
        (doc_id, doc_id is None or held_out(doc_id), 0.5, 1)
        for doc_id, _ in EDGE_CASE_TEXTS
    ]
    assert_rows(quality.quality_scores(spark, odd_corpus), expected)
    assert collect_rows(quality.quality_scores(spark, empty_corpus)) == []
