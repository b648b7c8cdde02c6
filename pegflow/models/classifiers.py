"""Random forest classifiers that predict categories and contract flags for all wallets from a labeled subset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    lit,
    right,
    sort_array,
    when,
)

from pegflow.models.features import get_feature_names, build_wallet_features
from pegflow.models.storage import ModelStore
from pegflow.operators.accounts import (
    attach_contract_flag,
    get_contract_flags,
    current_labels,
)
from pegflow.sources.scratch import MaterializedFrame

RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 8,
    "minInstancesPerNode": 2,
    "seed": 1,
}
WALLETS_PER_TRAINING_TASK = 20_000


def _train_test_split(target: Column, unlabeled_split: str) -> Column:
    """Hold out a quarter of the labeled wallets for testing, keyed on address so the split is stable across runs."""
    is_test = right("wallet_address", lit(1)).isin(*"0123")
    return (
        when(target.isNull(), unlabeled_split).when(is_test, "test").otherwise("train")
    )


def _train_random_forest(
    wallets: DataFrame, feature_cols: Sequence[str], target: Column
) -> PipelineModel | None:
    """Fit a random forest to the string ``target`` on the training split. Return None if the split is empty."""
    train_df = wallets.filter(col("data_split") == "train").withColumn("answer", target)
    num_rows, classes = train_df.agg(
        count("*"), sort_array(collect_set("answer"))
    ).first()
    if not num_rows:
        return None
    # Trees sample rows by position, so fix the partitioning and order to make the model depend only on the training set.
    num_partitions = 1 + num_rows // WALLETS_PER_TRAINING_TASK
    partitioned = train_df.repartition(
        num_partitions, "wallet_address"
    ).sortWithinPartitions("wallet_address")
    class_index = (array_position(lit(classes), col("answer")) - 1).cast("double")
    # Pad to three classes; the extras are never predicted. Spark rejects a single class, and a binary forest keeps a
    # reference to the session, which cannot be serialized to tasks once an Observation has been used in it.
    label = class_index.alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(3, len(classes))}},
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    forest = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(
        assembler.transform(partitioned).select("features", label)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=classes
    )
    return PipelineModel([assembler, forest, label_converter])


def build_label_features(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the label model's inputs: behavioural features and the contract flag."""
    return attach_contract_flag(build_wallet_features(transfers), accounts)


def score_labels(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to ``build_label_features`` output; both are null without a model."""
    if model is None:
        return features.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability")))
    return model.transform(features).select(
        *features.columns, "predicted_category", confidence.alias("confidence")
    )


def score_contracts(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``contract_score`` to ``build_wallet_features`` output, defaulting to 0.5 without a model."""
    if model is None:
        return features.withColumn("contract_score", lit(0.5))
    classes = model.stages[-1].getLabels()
    score = (
        vector_to_array(col("probability"))[classes.index("true")]
        if "true" in classes
        else lit(0.0)
    )
    return model.transform(features).select(
        *features.columns, score.alias("contract_score")
    )


def predict_labels(
    transfers: DataFrame, accounts: DataFrame, labels: DataFrame, store: ModelStore
) -> DataFrame:
    """Train on analysts' labels, publish the model with its held-out accuracy, and label every wallet."""
    features = build_label_features(transfers, accounts)
    target = col("known_category")
    joined = features.join(
        current_labels(labels).toDF("wallet_address", "known_category"),
        "wallet_address",
        "left",
    )
    wallets = MaterializedFrame(
        joined.withColumn("data_split", _train_test_split(target, "unlabeled"))
    )
    model = _train_random_forest(wallets.rows, get_feature_names(features), target)
    scored = wallets.advance(
        score_labels(model, wallets.rows).drop(*get_feature_names(features))
    ).rows

    metrics = (
        scored.filter(col("data_split") == "test")
        .groupBy(target)
        .agg(
            count("*").alias("wallets"),
            count_if(col("predicted_category") == target).alias("right"),
        )
        .agg(
            F.sum("wallets").alias("test_wallets"),
            (F.sum("right") / F.sum("wallets")).alias("accuracy"),
            (F.max("wallets") / F.sum("wallets")).alias("commonest_category_accuracy"),
        )
    )
    store.publish(metrics.first().asDict(), model)
    return scored


def predict_contracts(
    transfers: DataFrame, accounts: DataFrame, store: ModelStore
) -> DataFrame:
    """Train on known contract flags, publish the model with its held-out AUC, and score every wallet."""
    features = build_wallet_features(transfers)
    target = col("known_flag")
    joined = features.join(
        get_contract_flags(accounts).toDF("wallet_address", "known_flag"),
        "wallet_address",
        "left",
    )
    wallets = MaterializedFrame(
        joined.withColumn("data_split", _train_test_split(target, "unknown"))
    )
    model = _train_random_forest(
        wallets.rows, get_feature_names(features), target.cast("string")
    )
    scored = wallets.advance(
        score_contracts(model, wallets.rows).drop(*get_feature_names(features))
    ).rows

    test_df = scored.filter(col("data_split") == "test").withColumn(
        "label", target.cast("double")
    )
    num_contracts, num_others = test_df.agg(count_if(target), count_if(~target)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="contract_score")
    auc = evaluator.evaluate(test_df) if num_contracts and num_others else None
    store.publish(
        {
            "test_contracts": num_contracts,
            "test_others": num_others,
            "area_under_roc": auc,
        },
        model,
    )
    return scored
