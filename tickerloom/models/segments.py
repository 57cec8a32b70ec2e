"""Ticker segmentation by price level, volume and volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, is_finite, is_positive
from tickerloom.workspace import materialize

SEED = 20240115


def ticker_segments(stock: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster tickers with k-means, so that alert thresholds can be set per segment.

    The three features are standardised across tickers. Segments are numbered by ascending centroid
    price, which keeps their meaning stable between runs. Input rows are not deduplicated.
    """
    features = {
        "log_price": F.avg(F.log("price")),
        "log_volume": F.avg(F.log("volume")),
        "mean_move": F.avg(F.abs("day_change")),
    }
    valid_rows = stock.filter(
        is_positive("price") & (F.col("volume") > 0) & is_finite("day_change")
    )
    tickers = valid_rows.groupBy("ticker").agg(
        *(mean.alias(name) for name, mean in features.items())
    )
    tickers = materialize(tickers, "tickers")
    agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
    feature_stats = tickers.agg(
        *(F.array(*(func(name) for func in agg_funcs)) for name in features)
    ).first()
    if all(min_value == max_value for *_, min_value, max_value in feature_stats):
        return tickers.withColumn("segment", F.lit(0))

    standardised = {
        f"{name}_z": F.coalesce(
            finite_or_null(
                F.try_divide(
                    F.col(name) - mean, F.lit(stddev * (min_value < max_value))
                )
            ),
            F.lit(0.0),
        )
        for name, (mean, stddev, min_value, max_value) in zip(features, feature_stats)
    }
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    vectors = assembler.transform(tickers.withColumns(standardised))
    model = KMeans(k=num_segments, seed=SEED, initSteps=3, maxIter=100, tol=0.005).fit(
        vectors
    )

    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")) - 1
    return model.transform(vectors).select(
        *tickers.columns, segment.cast("int").alias("segment")
    )
