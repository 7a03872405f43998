"""A subject classifier trained on the stored labels, as an alternative to a hosted model."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.text import words
from shelfsight.learning.evaluation import (
    TEST,
    TRAIN,
    filter_split,
    report_metrics,
    split,
)
from shelfsight.market import Market
from shelfsight.operators.subjects import valid_code_or_null
from shelfsight.schemas import STRING, LONG, table_schema
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.shared import materialize
from shelfsight.sources.warehouse import Warehouse

SUBJECT_MODEL = "subject_model"
CLASS_SCHEMA = table_schema(label_code=STRING, count=LONG)
# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.2


def _with_features(books: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        books.withColumn("words", words(F.concat_ws(" ", "title", "overview")))
    )


def _load_class_counts(release: TableFolder) -> dict[str, int]:
    """Return the training row count per class, in label index order. At most nine rows are collected."""
    return dict(sorted(release.read("classes", CLASS_SCHEMA).collect()))


def predict_classes(release: TableFolder, books: DataFrame) -> DataFrame:
    """Add ``predicted_code`` using a saved model, without a shuffle. It is null if the training set was empty."""
    codes = list(_load_class_counts(release))
    if not codes:
        return books.withColumn("predicted_code", F.lit(None).cast("string"))
    model = (
        NaiveBayesModel.load((release.root / "model").path)
        .setProbabilityCol("")
        .setRawPredictionCol("")
    )
    code = F.get(F.lit(codes), F.col("prediction").cast("int"))
    return model.transform(_with_features(books)).select(
        *books.columns, code.alias("predicted_code")
    )


def train_subject_classifier(warehouse: Warehouse) -> DataFrame:
    """Train and publish the classifier, and return the label and predicted class of every book with an overview.

    Complement naive Bayes trains in a single pass, handles class imbalance, and degrades gracefully with noisy
    labels.
    """
    books = materialize(
        Market(warehouse)
        .catalog("book_id", "title", "overview", "udc_code")
        .where(F.col("overview") != "")
        .withColumn("label_code", valid_code_or_null(F.col("udc_code")))
        .withColumn(
            "split", F.when(F.isnull("label_code"), "unlabelled").otherwise(split())
        )
    )
    train = filter_split(books, TRAIN)
    with warehouse.releases(SUBJECT_MODEL).publish() as release:
        release.write("classes", train.groupBy("label_code").count())
        class_counts = _load_class_counts(release)
        if class_counts:
            label = (
                F.array_position(F.lit(list(class_counts)), F.col("label_code")) - 1
            ).cast("double")
            estimator = NaiveBayes(modelType="complement", smoothing=SMOOTHING)
            model = estimator.fit(_with_features(train).withColumn("label", label))
            model.save((release.root / "model").path)
        predictions = materialize(
            predict_classes(release, books).select(
                "book_id", "title", "split", "label_code", "predicted_code"
            )
        )
        majority_class = max(class_counts, key=class_counts.get, default=None)
        metrics = filter_split(predictions, TEST).agg(
            F.count("*").alias("test_books"),
            F.avg((F.col("label_code") == F.col("predicted_code")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.col("label_code") == majority_class).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
        report_metrics(release, SUBJECT_MODEL, metrics)
    return predictions
