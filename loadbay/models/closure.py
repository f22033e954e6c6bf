"""Predict from their text which new questions are likely to be closed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.posts import get_first_seen_questions
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset

# Words are hashed to this many features, which bounds the model size regardless of vocabulary size.
N_FEATURES = 1 << 16
# L2 penalty on the summed loss; its effect decreases as the training set grows.
PENALTY = 20.0


def predict_closure_probabilities(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Fit a logistic regression of `closed` on `words` and add the predicted `probability` to `new_df`."""
    n_questions, n_closed = train_df.agg(F.count("*"), F.count_if("closed")).first()
    if n_closed in (0, n_questions):
        return new_df.withColumn(
            "probability", F.lit((n_closed + 1) / (n_questions + 2))
        )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    estimator = LogisticRegression(
        regParam=PENALTY / n_questions, standardization=False, tol=1e-3
    )
    model = estimator.fit(
        hashing_tf.transform(train_df.selectExpr("words", "double(closed) AS label"))
    )
    predictions = model.transform(hashing_tf.transform(new_df))
    return predictions.select(
        *new_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def question_closure_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01"
) -> DataFrame:
    """Train on questions first ingested before `cutoff`, and score the first-seen version of later questions."""
    questions = materialize(
        get_first_seen_questions(read_dataset(spark, data_dir, "questions"), cutoff)
    )
    predictions = predict_closure_probabilities(
        questions.filter("trains"), questions.filter("NOT trains")
    )
    return predictions.select("id", "closed", "probability")
