"""Behavioural wallet segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from pegflow.functions.amounts import total
from pegflow.functions.dates import count_distinct_days
from pegflow.operators.transfers import explode_wallet_legs
from pegflow.sources.scratch import MaterializedFrame

FEATURE_COLUMNS = ("transaction_count", "active_days", "gross_inflow", "gross_outflow")
SCALED_FEATURE_COLUMNS = tuple(f"{feature}_z" for feature in FEATURE_COLUMNS)
# Set well above what convergence requires; reaching this limit is treated as an error.
_MAX_ITERATIONS = 1_000


def _with_scaled_features(wallets: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed feature across all wallets, or 0 if the feature is constant."""
    log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
    stats = wallets.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features]
    ).first()
    return wallets.withColumns(
        {
            name: (value - mean) / stddev if has_variance else lit(0.0)
            for name, value, (mean, stddev, has_variance) in zip(
                SCALED_FEATURE_COLUMNS, log_features, stats, strict=True
            )
        }
    )


def segment_wallets(
    transfers: DataFrame, num_segments: int = 6, short_span: bool = False
) -> DataFrame:
    """Return each wallet's ``FEATURE_COLUMNS`` across all assets, its scaled features and its k-means ``segment``."""
    wallets = MaterializedFrame(
        explode_wallet_legs(transfers)
        .groupBy("wallet_address")
        .agg(
            count_distinct("transaction_hash").alias("transaction_count"),
            count_distinct_days("block_date", short_span).alias("active_days"),
            total("inflow").alias("gross_inflow"),
            total("outflow").alias("gross_outflow"),
        )
    )
    features = _with_scaled_features(wallets.rows)
    if not wallets.count:
        return features.withColumn("segment", lit(0).cast("long"))
    vectors = VectorAssembler(
        inputCols=list(SCALED_FEATURE_COLUMNS), outputCol="features"
    ).transform(features)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_segments, seed=1, maxIter=_MAX_ITERATIONS, tol=0.01, solver="row"
    ).fit(vectors)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments did not settle in {_MAX_ITERATIONS} iterations"
        )
    return model.transform(vectors).select(
        *features.columns, col("prediction").cast("long").alias("segment")
    )


def summarize_segments(segmented_wallets: DataFrame) -> DataFrame:
    """Return the wallet count and centroid of each segment."""
    means = [avg(name).alias(name) for name in SCALED_FEATURE_COLUMNS]
    return segmented_wallets.groupBy("segment").agg(
        count("*").alias("wallet_count"), *means
    )
