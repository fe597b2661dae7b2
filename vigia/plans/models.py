"""Model jobs: vehicle-theft features and hotspots, count trees, scoring trees and their tuning."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import quarter_index, weekday_mon0
from vigia.functions.numbers import decimal_comma
from vigia.operators import models as MO
from vigia.operators.trees import TreeFit, encode_features, feature_array, grow_trees, tree_prediction
from vigia.plans.forecasting import daily_incident_counts
from vigia.plans.scoring import scored_with_hour
from vigia.runtime import fresh_dir, output_dir, read_table, write_table

VEHICLE_CATEGORIES = ["DESCR_MARCA_VEICULO", "DESCR_COR_VEICULO", "DESCR_TIPO_VEICULO", "BAIRRO"]


def vehicle_theft_points(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicle-theft rows with a described vehicle and numeric coordinates."""
    r = read_table(spark, tables, "incident_reports")
    r = r.where((F.substring_index("SOURCE_FILE", "/", 1) == "furto_veiculo") & F.col("LONGITUDE").isNotNull()
                & F.col("DESCR_MARCA_VEICULO").isNotNull() & F.col("DESCR_TIPO_VEICULO").isNotNull()
                & F.col("DESCR_COR_VEICULO").isNotNull())
    r = r.withColumns({"lat": decimal_comma("LATITUDE"), "lon": decimal_comma("LONGITUDE")})
    return r.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))


def prepare_vehicle_features(spark: SparkSession, tables: str) -> DataFrame:
    """Sparse study features per vehicle theft: mode-imputed one-hot categories and standardized coordinates."""
    return MO.sparse_one_hot_features(vehicle_theft_points(spark, tables), VEHICLE_CATEGORIES, ["lat", "lon"], ["NUM_BO", "ANO_BO"])


def _labeled_points(spark: SparkSession, tables: str, k: int = 10, seed: int = 0, starts: int = 3) -> DataFrame:
    pts = vehicle_theft_points(spark, tables).select("NUM_BO", "ANO_BO", "lat", "lon")
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts).persist()
    best = None
    for s in range(seed, seed + starts):
        model = KMeans(k=k, seed=s, maxIter=100, tol=1e-9).fit(feats)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    labeled = best[1].transform(feats).select("NUM_BO", "ANO_BO", "lat", "lon", F.col("prediction").alias("cluster"))
    out = write_table(labeled, fresh_dir(spark, "geo_cluster_labels"))
    feats.unpersist()
    return out


def geo_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Ten k-means hotspots of vehicle thefts on raw coordinates: size and mean center of each.

    MLlib k-means from seed 0 (and two further starts, keeping the lowest cost);
    each point's label is written below the shared folder.
    """
    labeled = _labeled_points(spark, tables)
    return labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), F.avg("lat").alias("center_lat"),
                                          F.avg("lon").alias("center_lon"))


def cluster_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the geographic clusters over all labeled points."""
    return MO.silhouette(_labeled_points(spark, tables), "lat", "lon", "cluster")


def train_test_split(spark: SparkSession, tables: str, seed: int = 42, test: float = 0.25) -> DataFrame:
    """Each report row to ``train`` or ``test`` by a seeded hash of all its values."""
    r = read_table(spark, tables, "incident_reports")
    u = MO.hash_fraction([F.col(c) for c in r.columns], seed)
    return r.select("NUM_BO", "ANO_BO", "SOURCE_FILE", F.when(u < test, "test").otherwise("train").alias("split"))


def _calendar_features(df: DataFrame) -> DataFrame:
    d = F.col("day")
    return df.withColumns({"weekday": weekday_mon0(d).cast("double"), "month": F.month(d).cast("double"),
                           "quarter": quarter_index(F.month(d)).cast("double"), "dom": F.dayofmonth(d).cast("double")})


def fit_count_tree(spark: SparkSession, tables: str, seed: int = 7) -> DataFrame:
    """Regression trees of daily counts from calendar features, per city-day and statewide per day.

    A quarter of the city-days and of the days, by a seeded hash, only tests the trees.
    """
    series = write_table(daily_incident_counts(spark, tables), fresh_dir(spark, "series"))
    calendar = ["weekday", "month", "quarter", "dom"]
    results = []
    for grain, keys, categorical, depth, leaf in [("city_day", ["cidade", "day"], ["cidade"], 2, 100), ("day", ["day"], [], 3, 50)]:
        counts = _calendar_features(series.groupBy(*keys).agg(F.sum("y").alias("y")))
        tests = (MO.hash_fraction([F.lit(grain), *map(F.col, keys)], seed) < 0.25).cast("int")
        rows, _ = encode_features(counts.withColumn("fold", tests), categorical, calendar)
        rows = write_table(rows.select("x", "y", "fold"), fresh_dir(spark, "count_rows"))
        fit = TreeFit(grain, (*categorical, *calendar), depth, leaf, held_out=1)
        trees = grow_trees(rows, [fit], categorical, calendar, F.col("fold"))
        scored = rows.select("fold", "y", tree_prediction(trees.nodes, len(categorical))("x").alias("prediction"))
        m = {r.fold: r for r in MO.regression_metrics(scored, "y", "prediction", by=["fold"]).collect()}
        test = m.get(1)
        results.append((grain, m[0].rows if 0 in m else 0, test.rows if test else 0, *([test.mse, test.mae, test.r2] if test else [None] * 3)))
    return spark.createDataFrame(results, "grain string, train_rows long, test_rows long, test_mse double, "
                                          "test_mae double, test_r2 double")


TREE_CATEGORIES = ["cidade", "bairro", "logradouro"]
TREE_NUMBERS = ["estacao", "periodo", "mes", "dia", "hora", "ano", "densidade", "idh", "mes_sin", "mes_cos", "dia_sin", "dia_cos"]
# Features of the four scoring trees; each one adds to those of the tree before.
_BASIC = ("cidade", "bairro", "estacao", "periodo")
_CALENDAR = (*_BASIC, "mes", "dia", "hora")
_STREET = (*_CALENDAR, "logradouro")
TREE_FEATURES = {"basic": _BASIC, "calendar": _CALENDAR, "street": _STREET, "all": (*TREE_CATEGORIES, *TREE_NUMBERS)}


def score_tree_input(spark: SparkSession, tables: str) -> DataFrame:
    """Street-grain scored rows with the hour and the target ``pontos / max(pontos)``."""
    s = scored_with_hour(spark, tables, street=True)
    top = s.select(F.max("pontos")).scalar()
    return s.withColumn("y", F.try_divide(F.col("pontos").cast("double"), top))


def train_score_trees(spark: SparkSession, tables: str, max_depth: int = 20, min_leaf: int = 100) -> DataFrame:
    """Fit the four scoring trees on all rows, save each with its category codes, and report in-sample fit."""
    return save_score_trees(score_tree_input(spark, tables), output_dir(spark, "score_trees", tables), max_depth, min_leaf)


def save_score_trees(data: DataFrame, path: str, max_depth: int = 20, min_leaf: int = 100) -> DataFrame:
    """Fit the scoring trees to ``data``, as of :func:`score_tree_input`, and save them below ``path``; one row of errors per tree."""
    spark = data.sparkSession
    rows, codes = encode_features(data, TREE_CATEGORIES, TREE_NUMBERS)
    fits = [TreeFit(name, features, max_depth, min_leaf) for name, features in TREE_FEATURES.items()]
    trees = grow_trees(rows, fits, TREE_CATEGORIES, TREE_NUMBERS)
    results = []
    for name, features in TREE_FEATURES.items():
        folder = f"{path}/{name}"
        trees.nodes.where(F.col("tree") == name).write.mode("overwrite").parquet(f"{folder}/nodes")
        codes.where(F.col("column").isin(*features)).write.mode("overwrite").parquet(f"{folder}/codes")
        last = max((d for n, d in trees.errors if n == name), default=None)
        e = trees.errors.get((name, last), {"rows": 0, "seen_r2": None, "depth": 0, "leaves": 0})
        results.append((name, e["rows"], e["seen_r2"], e["depth"], e["leaves"]))
    return spark.createDataFrame(results, "model string, train_rows long, r2 double, depth int, leaves int")


def tune_score_tree(spark: SparkSession, tables: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validation of 36 depth and leaf-size pairs for the full scoring tree.

    Folds come from a seeded hash of each row. One deep tree per fold and leaf
    size is grown, all 20 together; cut at a smaller depth it is the tree of
    that depth. A candidate's fit time is its share of the time that the levels
    up to its depth took. The best candidate is saved with the results.
    """
    depths, leaves = range(10, 27, 2), range(100, 251, 50)
    data = score_tree_input(spark, tables)
    data = data.withColumn("fold", (MO.hash_fraction([F.col(c) for c in data.columns], seed) * folds).cast("int"))
    rows, _ = encode_features(data, TREE_CATEGORIES, TREE_NUMBERS)
    fits = [TreeFit(f"{leaf}/{k}", TREE_FEATURES["all"], max(depths), leaf, held_out=k) for leaf in leaves for k in range(folds)]
    errors = grow_trees(rows, fits, TREE_CATEGORIES, TREE_NUMBERS, F.col("fold")).errors
    found = []
    for leaf in leaves:
        trees = [{d: e for (name, d), e in errors.items() if name == f"{leaf}/{k}"} for k in range(folds)]
        for depth in depths:
            cut = [t[min(depth, max(t))] for t in trees if t]
            scores = [e["held_out_r2"] for e in cut if e["held_out_r2"] is not None]
            found.append((depth, leaf, sum(scores) / len(scores) if scores else None, sum(e["seconds"] for e in cut) / max(len(cut), 1)))
    out = spark.createDataFrame(found, "max_depth int, min_leaf int, mean_r2 double, mean_fit_seconds double")
    best = max(found, key=lambda r: (r[2] is not None, r[2], -r[0], -r[1]))
    is_best = (F.col("max_depth") == best[0]) & (F.col("min_leaf") == best[1])
    out.withColumn("best", is_best).write.mode("overwrite").parquet(fresh_dir(spark, "score_tree_tuning"))
    return out


def score_model_evaluation(spark: SparkSession, tables: str, k: int = 30) -> DataFrame:
    """Evaluate the full scoring tree on its scored rows.

    One table with sections: ``overall`` (MSE, MAE, MAPE, R²), actual against
    predicted sums ``by_shift``, ``by_season``, ``by_month`` and ``by_place``
    (neighborhood), and the ``k`` ``largest_errors``. The tree saved by the
    training job is reused when present.
    """
    trees = output_dir(spark, "score_trees", tables)
    folder = f"{trees}/all"
    data = score_tree_input(spark, tables)
    try:
        nodes = spark.read.parquet(f"{folder}/nodes")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        save_score_trees(data, trees)
        nodes = spark.read.parquet(f"{folder}/nodes")
    data = feature_array(data, TREE_CATEGORIES, TREE_NUMBERS, spark.read.parquet(f"{folder}/codes"))
    data = data.withColumn("prediction", tree_prediction(nodes, len(TREE_CATEGORIES))("x")).withColumnRenamed("y", "label")
    # Stored, as each section reads it.
    pred = write_table(data.select("periodo", "estacao", "mes", "bairro", "location", "ano", "dia", "label", "prediction"),
                       fresh_dir(spark, "tree_predictions"))
    m = MO.regression_metrics(pred, "label", "prediction").select(
        F.lit("overall").alias("section"), F.lit(None).cast("string").alias("key"), "rows",
        F.lit(None).cast("double").alias("actual"), F.lit(None).cast("double").alias("predicted"),
        "mse", "mae", "mape", "r2")
    dims = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).cast("string").alias("key"))
                     for s, c in [("by_shift", "periodo"), ("by_season", "estacao"), ("by_month", "mes"),
                                  ("by_place", "bairro")]])
    sums = pred.select("label", "prediction", F.inline(dims)).groupBy("section", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("actual"), F.sum("prediction").alias("predicted"))
    none = F.lit(None).cast("double")
    sums = sums.select("*", none.alias("mse"), none.alias("mae"), none.alias("mape"), none.alias("r2"))
    err = F.abs(F.col("prediction") - F.col("label"))
    worst = pred.orderBy(err.desc(), "location", "ano", "mes", "dia").limit(k).select(
        F.lit("largest_errors").alias("section"),
        F.concat_ws("|", "location", F.format_string("%04d-%02d-%02d", "ano", "mes", "dia")).alias("key"),
        F.lit(1).cast("long").alias("rows"), F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (err * err).alias("mse"), err.alias("mae"), none.alias("mape"), none.alias("r2"))
    return m.unionByName(sums).unionByName(worst)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM p0 WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1)")


_CODE_SQL = "dense_rank() OVER (ORDER BY {c} COLLATE \"C\") - 1"

# Independent SQL statement of the vehicle-theft features, for checks against DuckDB.
PREPARE_VEHICLE_FEATURES_SQL = f"""
WITH p0 AS (
  SELECT NUM_BO, ANO_BO, DESCR_MARCA_VEICULO, DESCR_COR_VEICULO, DESCR_TIPO_VEICULO, BAIRRO,
         TRY_CAST(replace(LATITUDE, ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(LONGITUDE, ',', '.') AS DOUBLE) AS lon
  FROM incident_reports
  WHERE split_part(SOURCE_FILE, '/', 1) = 'furto_veiculo' AND LONGITUDE IS NOT NULL
    AND DESCR_MARCA_VEICULO IS NOT NULL AND DESCR_TIPO_VEICULO IS NOT NULL AND DESCR_COR_VEICULO IS NOT NULL),
p AS (
  SELECT NUM_BO, ANO_BO, lat, lon,
         {', '.join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in VEHICLE_CATEGORIES)}
  FROM p0 WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
c AS (
  SELECT *, {', '.join(f"{_CODE_SQL.format(c=c)} AS k{i}" for i, c in enumerate(VEHICLE_CATEGORIES))},
         (lat - avg(lat) OVER ()) / stddev_pop(lat) OVER () AS zlat, (lon - avg(lon) OVER ()) / stddev_pop(lon) OVER () AS zlon
  FROM p),
s AS (SELECT *, {', '.join(f"max(k{i}) OVER () AS n{i}" for i in range(len(VEHICLE_CATEGORIES)))} FROM c),
o AS (SELECT *, 0 AS o0, n0 AS o1, n0 + n1 AS o2, n0 + n1 + n2 AS o3, n0 + n1 + n2 + n3 AS o4 FROM s)
SELECT NUM_BO, ANO_BO, CAST(o4 + 2 AS INTEGER) AS size,
       CAST(list_filter([{', '.join(f"CASE WHEN k{i} > 0 THEN o{i} + k{i} - 1 END" for i in range(4))},
                         CASE WHEN zlat <> 0 THEN o4 END, CASE WHEN zlon <> 0 THEN o4 + 1 END],
                        lambda x: x IS NOT NULL) AS INTEGER[]) AS indices,
       list_filter([{', '.join(f"CASE WHEN k{i} > 0 THEN 1.0 END" for i in range(4))},
                    CASE WHEN zlat <> 0 THEN zlat END, CASE WHEN zlon <> 0 THEN zlon END],
                   lambda x: x IS NOT NULL) AS "values"
FROM o
"""
