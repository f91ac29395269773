"""Assessing candidate maps and choosing one per month and region.

Every step is a Spark aggregate or window keyed by ``(month, region, candidate)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import correlation, quality_label

MAP_KEYS = ["month", "region", "candidate"]
LAYERS = ["mm", "slope_deg", "roughness", "tri", "curvature"]
TERRAIN = ["slope_deg", "roughness", "tri", "curvature"]
LEVEL_ORDER = ("low", "med", "high")
Z_975 = 1.959963984540054


def t_critical_975(df) -> F.Column:
    """Two-sided 5 % critical value of Student's t (Abramowitz and Stegun 26.7.5 expansion)."""
    z = Z_975
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    v = df.cast("double")
    return F.lit(z) + F.lit(g1) / v + F.lit(g2) / (v * v) + F.lit(g3) / (v * v * v) + F.lit(g4) / (v * v * v * v)


def _stats(prefix: str, col: str, cond: F.Column) -> list[F.Column]:
    v = F.when(cond, F.col(col))
    return [
        F.min(v).alias(f"{prefix}_{col}_min"),
        F.max(v).alias(f"{prefix}_{col}_max"),
        F.avg(v).alias(f"{prefix}_{col}_mean"),
        F.median(v).alias(f"{prefix}_{col}_median"),
        F.stddev_samp(v).alias(f"{prefix}_{col}_sd"),
        F.var_samp(v).alias(f"{prefix}_{col}_var"),
    ]


def _trend(prefix: str, col: str, cond: F.Column) -> list[F.Column]:
    y = F.when(cond, F.col(col))
    x = F.when(cond & F.col(col).isNotNull(), F.col("dist_m"))
    n = F.count(F.when(cond & F.col(col).isNotNull(), 1))
    r = correlation(x, y)
    r2 = r * r
    adj = F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - 2)
    t = F.abs(r) * F.sqrt((n - 2) / F.greatest(F.lit(1e-300), F.lit(1.0) - r2))
    return [
        r.alias(f"{prefix}_{col}_dist_corr"),
        F.when(n > 2, adj).alias(f"{prefix}_{col}_dist_adj_r2"),
        F.when(n > 2, t > t_critical_975(n - 2)).alias(f"{prefix}_{col}_dist_p05"),
    ]


def surface_features(layers: DataFrame) -> DataFrame:
    """Eighty-six artefact features per candidate map.

    ``layers``: per cell ``month, region, candidate, mm`` (unclamped), the four
    terrain layers of the mm surface (cells with complete neighbourhoods only),
    ``dist_m`` to the nearest mapping station and ``near``. Features: region,
    whether any cell is negative, and for all cells and for the near ones:
    min, max, mean, median, SD and variance of the five layers, and for each
    terrain layer its correlation, adjusted R² and slope significance against distance.
    """
    keep = F.lit(True)
    for layer in TERRAIN:
        keep = keep & F.col(layer).isNotNull()
    aggs = [F.max((F.col("mm") < 0).cast("int")).cast("boolean").alias("any_negative")]
    for prefix, cond in (("all", keep), ("near", keep & F.col("near"))):
        for layer in LAYERS:
            aggs += _stats(prefix, layer, cond)
        for layer in TERRAIN:
            aggs += _trend(prefix, layer, cond)
    return layers.groupBy(*MAP_KEYS).agg(*aggs)


def rule_classifier(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Artefact class and probability from surface features, without a trained model.

    Bull's-eyes around stations make the surface much steeper near stations than
    overall; negative rain makes a map unusable. ``p_ugly`` is a logistic of the
    near/all mean-slope ratio, raised to at least 0.6 when any cell is negative.
    """
    ratio = F.coalesce(F.try_divide("near_slope_deg_mean", "all_slope_deg_mean"), F.lit(1.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-6.0 * (ratio - 1.5)))
    p = F.when(F.col("any_negative"), F.greatest(p, F.lit(0.6))).otherwise(p)
    return features.select(*MAP_KEYS, p.alias("p_ugly")).withColumn(
        "map_class", F.when(F.col("p_ugly") > threshold, "isUgly").otherwise("notUgly")
    )


def error_metrics(loo: DataFrame, by: list[str]) -> DataFrame:
    """R², RMSE, MAE and bias (observed − predicted) in mm and anomaly."""
    aggs = [F.count("*").alias("n_stations")]
    for unit, o, p in (("rf", "obs_rf", "pred_rf"), ("anom", "obs_anom", "pred_anom")):
        err = F.col(o) - F.col(p)
        aggs += [
            F.regr_r2(F.col(o), F.col(p)).alias(f"r2_{unit}"),
            F.sqrt(F.avg(err * err)).alias(f"rmse_{unit}"),
            F.avg(F.abs(err)).alias(f"mae_{unit}"),
            F.avg(err).alias(f"bias_{unit}"),
        ]
    return loo.groupBy(*by).agg(*aggs)


def map_validation(cells: DataFrame, loo: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per candidate map: class, grid extremes, negative cells, stations and error metrics."""
    grid = cells.groupBy(*MAP_KEYS).agg(
        F.min("rf_mm_raw").alias("grid_min"),
        F.max("rf_mm_raw").alias("grid_max"),
        F.count_if(F.col("rf_mm_raw") < 0).alias("neg_cells"),
        F.count("*").alias("n_cells"),
    )
    negs = loo.groupBy(*MAP_KEYS).agg(F.count_if("neg_rf_zero").alias("neg_stations"))
    metrics = error_metrics(loo, MAP_KEYS)
    return (
        classes.join(grid, MAP_KEYS)
        .join(negs, MAP_KEYS, "left")
        .join(metrics, MAP_KEYS, "left")
        .withColumn("level", F.split("candidate", "_").getItem(0))
    )


def _rescaled(err: str) -> F.Column:
    """NULL for a map that peaks under half a millimetre."""
    return F.lit(100.0) - F.try_divide(F.lit(100.0) * F.bround(F.col(err), 0), F.bround(F.col("grid_max"), 0))


def scored(validation: DataFrame) -> DataFrame:
    """The median of up to four 0-100 scores: R², classifier confidence, MAE and RMSE against the grid maximum."""
    parts = F.array(
        F.lit(100.0) * F.bround(F.col("r2_rf"), 2),
        F.lit(100.0) * F.bround(F.lit(1.0) - F.col("p_ugly"), 2),
        _rescaled("mae_rf"),
        _rescaled("rmse_rf"),
    )
    present = F.array_sort(F.array_compact(parts))
    n = F.size(present)
    middle = [F.get(present, F.floor(i / 2).cast("int")) for i in (n - 1, n)]
    return validation.withColumn("score", (middle[0] + middle[1]) / 2)


def _tie_order(fallback: bool, prefer_free: bool = False) -> list[F.Column]:
    order = [F.col("candidate").endswith("_free").desc()] if prefer_free else []
    order.append(F.col("score").desc_nulls_last())
    if fallback:
        order.append(F.col("p_ugly").asc_nulls_last())
    return order + [
        F.bround("r2_rf", 2).desc_nulls_last(),
        F.bround("mae_rf", 0).asc_nulls_last(),
        F.bround("rmse_rf", 0).asc_nulls_last(),
        F.col("candidate"),
    ]


def select_best(validation: DataFrame, by: list[str] | None = None, prefer_free: bool = False) -> DataFrame:
    """Best clean map per group by score; groups without a clean map rank all maps.

    With ``prefer_free`` a clean map whose variogram was fitted without presets wins outright.
    """
    by = by or ["month", "region"]
    v = scored(validation)
    g = Window.partitionBy(*by)
    v = v.withColumn("_clean", F.max((F.col("map_class") == "notUgly").cast("int")).over(g) == 1)
    pool = v.where(~F.col("_clean") | (F.col("map_class") == "notUgly"))
    clean_w = Window.partitionBy(*by).orderBy(*_tie_order(False, prefer_free))
    fall_w = Window.partitionBy(*by).orderBy(*_tie_order(True))
    pos = F.when(F.col("_clean"), F.row_number().over(clean_w)).otherwise(F.row_number().over(fall_w))
    best = pool.withColumn("_pos", pos).where(F.col("_pos") == 1)
    return best.withColumn("fallback", ~F.col("_clean")).drop("_pos", "_clean")


def escalate(validation: DataFrame) -> DataFrame:
    """Winner at the first level (low, med, high) with a clean map, else the fallback over all.

    Returns every candidate of the levels tried, with ``is_winner`` marking the choice.
    """
    v = scored(validation).withColumn(
        "_lvl", F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("level"))
    )
    g = Window.partitionBy("month", "region")
    first_clean = F.min(F.when(F.col("map_class") == "notUgly", F.col("_lvl"))).over(g)
    v = v.withColumn("_settle", first_clean)
    tried = v.where(F.col("_settle").isNull() | (F.col("_lvl") <= F.col("_settle")))
    at_level = tried.where(F.col("_lvl") == F.col("_settle"))
    best_clean = select_best(at_level.drop("score"), ["month", "region"]).select("month", "region", "candidate")
    fallback = select_best(tried.where(F.col("_settle").isNull()).drop("score"), ["month", "region"]).select(
        "month", "region", "candidate"
    )
    winners = best_clean.unionByName(fallback).withColumn("is_winner", F.lit(True))
    out = tried.join(winners, MAP_KEYS, "left").fillna(False, ["is_winner"])
    return out.select(
        "month", "region", "level", "candidate", "map_class", "p_ugly", "score", "r2_rf", "mae_rf", "rmse_rf",
        F.col("_settle").isNull().alias("fallback"), "is_winner",
    )


def quality(winners_loo: DataFrame) -> DataFrame:
    """Quality label per month and region from the chosen map's R², and statewide from pooled R²."""
    per = error_metrics(winners_loo, ["month", "region"])
    pooled = error_metrics(winners_loo.withColumn("region", F.lit("All")), ["month", "region"])
    both = per.unionByName(pooled)
    return both.select("month", "region", "n_stations", "r2_rf", quality_label("r2_rf").alias("quality"))


def _feature_names(features: DataFrame) -> list[str]:
    skip = set(MAP_KEYS) | {"is_ugly", "label", "_fold"}
    return [c for c in features.columns if c not in skip]


def _prepared(features: DataFrame, names: list[str]) -> DataFrame:
    """Features as non-NULL doubles (booleans as 0/1, missing as -1) for the forest."""
    cols = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(-1.0)), F.lit(-1.0)).alias(f"x_{i}") for i, c in enumerate(names)]
    return features.select("*", *cols)


def fit_map_classifier(labelled: DataFrame, trees: int = 50, depth: int = 5, seed: int = 20240101):
    """Random forest on surface features; ``labelled`` has the features and boolean ``is_ugly``.

    Returns ``(model, names)``: the fitted MLlib pipeline and the feature names it expects.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    names = _feature_names(labelled)
    data = _prepared(labelled, names).withColumn("label", F.col("is_ugly").cast("double"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"x_{i}" for i in range(len(names))], outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="prob"),
        ]
    )
    return pipe.fit(data), names


def model_classifier(model, names: list[str], threshold: float = 0.5):
    """A classifier callable for the map product that scores surface features with a trained forest."""
    from pyspark.ml.functions import vector_to_array

    def classify(features: DataFrame) -> DataFrame:
        scored = model.transform(_prepared(features, names))
        p = F.element_at(vector_to_array("prob"), 2)
        return scored.select(*MAP_KEYS, p.alias("p_ugly")).withColumn(
            "map_class", F.when(F.col("p_ugly") > threshold, "isUgly").otherwise("notUgly")
        )

    return classify


def save_classifier(model, names: list[str], path: str) -> None:
    """Writes a forest of ``fit_map_classifier``, with its feature names, to the folder ``path``."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/forest")
    spark.createDataFrame([(i, name) for i, name in enumerate(names)], "i int, name string").write.mode("overwrite").parquet(f"{path}/names")


def load_classifier(path: str):
    """The classifier that ``save_classifier`` wrote."""
    from pyspark.ml import PipelineModel

    rows = SparkSession.getActiveSession().read.parquet(f"{path}/names").orderBy("i").collect()
    return model_classifier(PipelineModel.load(f"{path}/forest"), [r.name for r in rows])
