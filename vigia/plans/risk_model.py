"""The served risk model: training, request scoring and the risk calendar.

Training reads the neighborhood-grain model input, standardizes the date
features, holds out 20% of rows by a seeded hash and trains the embedding
regressor data-parallel. The model, its scaler and the neighborhood code
table are saved below the shared folder; scoring jobs load them from there
(training first when no model was saved for the input folder).
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import SEASON_CODES, SHIFT_CODES, cyclic, label_map, season
from vigia.operators import neural as NN
from vigia.operators import requests as RQ
from vigia.operators.models import hash_fraction
from vigia.operators.relational import dense_codes, group_row_number
from vigia.operators.scoring import NEIGHBORHOOD_DIMS, attach_marginal_counts, risk_target, safety_score
from vigia.plans.scoring import build_location_dimension, frequency_points_neighborhood, recent_incidents
from vigia.runtime import fresh_dir, output_dir, read_table, ship_package, write_table


def _model_dir(spark: SparkSession, tables: str) -> str:
    return output_dir(spark, "risk_model", tables)


def _standardized(cols: list[Column], scaler: list[tuple[float, float]]) -> Column:
    return F.array(*[((c.cast("double") - m) / (s if s > 0 else 1.0)) for c, (m, s) in zip(cols, scaler)])


def _training_rows(scored: DataFrame) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Model input of neighborhood-grain ``scored`` rows with a ``neighborhood_code``, and the scaler of its date features."""
    enc = risk_target(scored)
    stats = enc.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in NN.DATE_FEATURES]).collect()[0]
    scaler = [(float(stats[c][0] or 0.0), float(stats[c][1] or 0.0)) for c in NN.DATE_FEATURES]
    values = [F.col(c) for c in scored.columns]
    split = F.when(hash_fraction(values, 42) < 0.2, "val").otherwise("train")
    rows = enc.select(F.col("neighborhood_code").alias("code"),
                      _standardized([F.col(c) for c in NN.DATE_FEATURES], scaler).alias("x"),
                      F.col("target").alias("y"), split.alias("split"), F.xxhash64(*values).alias("place"))
    return rows, scaler


def fit_risk_model(scored: DataFrame, epochs: int = 10, seed: int = 42, rate: float = 0.02) -> tuple[dict, list, list[tuple]]:
    """Weights, scaler and the errors of each epoch of a risk model fitted to ``scored``.

    ``scored`` holds neighborhood-grain rows with their frequency points and a
    dense ``neighborhood_code``. A fifth of them, by a seeded hash, only
    validates.
    """
    spark = scored.sparkSession
    ship_package(spark)
    rows, scaler = _training_rows(scored)
    stored = write_table(rows, fresh_dir(spark, "risk_training_rows"))
    shape = stored.agg(F.max("code").alias("code"), F.median("y").alias("y"), F.count_if(F.col("split") == "train").alias("n")).first()
    shards = -(-shape.n // NN.SHARD_ROWS) or 1
    train = stored.where(F.col("split") == "train").withColumn("shard", F.pmod("place", F.lit(shards)))
    params = NN.init_params((shape.code if shape.code is not None else -1) + 1, seed, min(max(shape.y or 0.5, 0.01), 0.99))
    history = []
    for epoch in range(1, epochs + 1):
        params = NN.train_epoch(train, params, rate, seed + epoch)
        errs = {r.split: r for r in NN.evaluate(stored, params).collect()}
        tr, va = errs.get("train"), errs.get("val")
        history.append((epoch, tr.mae if tr else None, va.mae if va else None, va.mse if va else None,
                        va.mape if va else None))
    return params, scaler, history


def train_embedding_regressor(spark: SparkSession, tables: str) -> DataFrame:
    """Train the served risk model and save it; one row of train and validation errors per epoch."""
    incidents = recent_incidents(spark, tables)
    dimension = build_location_dimension(spark, tables, incidents)
    codes = dimension.select(F.concat("cidade", F.lit("|"), "bairro").alias("bairro"), "neighborhood_code").distinct()
    scored = frequency_points_neighborhood(spark, tables, incidents).join(codes, "bairro")
    params, scaler, history = fit_risk_model(scored)
    last_day = scored.select(F.max(F.make_date("ano", "mes", "dia"))).first()[0]
    save_model(spark, _model_dir(spark, tables), params, scaler, dimension, last_day)
    return spark.createDataFrame(history, "epoch int, train_mae double, val_mae double, val_mse double, "
                                          "val_mape double")


def save_model(spark: SparkSession, path: str, params: dict, scaler: list, dimension: DataFrame, last_day: date | None = None) -> None:
    """Weights, scaler, last training day and neighborhood code table of the model, as Parquet tables under ``path``."""
    flat = NN.flatten(params)
    spark.createDataFrame([(len(params["E"]), flat.tolist(), json.dumps(scaler), last_day)],
                          "num_codes long, weights array<double>, scaler string, last_day date").write.mode("overwrite").parquet(
        f"{path}/weights")
    dimension.select("neighborhood_code", "cidade", "bairro").distinct().write.mode("overwrite").parquet(
        f"{path}/codes")


def load_model(spark: SparkSession, path: str) -> tuple[dict, list, DataFrame]:
    """(weights, scaler, neighborhood code table) of a saved model."""
    row = spark.read.parquet(f"{path}/weights").collect()[0]
    params = NN.unflatten(np.array(row.weights, dtype=float), int(row.num_codes))
    return params, [tuple(s) for s in json.loads(row.scaler)], spark.read.parquet(f"{path}/codes")


def _model(spark: SparkSession, tables: str):
    path = _model_dir(spark, tables)
    try:
        return load_model(spark, path)
    except Exception as exc:  # no model saved for these tables yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        train_embedding_regressor(spark, tables)
        return load_model(spark, path)


def _features(day: Column, season_code: Column, shift_code: Column) -> list[Column]:
    ms, mc = cyclic(F.month(day), 12)
    ds, dc = cyclic(F.dayofmonth(day), 30)
    return [season_code, F.year(day), ms, mc, ds, dc, shift_code]


def score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, expand and score every logged score request; report as records or axes.

    Places are matched to the model's neighborhood codes by name. Date
    features a request leaves open (season-only requests) take their training
    mean. Invalid and unknown-place requests keep their status and errors; places
    that are served but weren't in the training data have the status ``not_in_model``.
    """
    ship_package(spark)
    params, scaler, codes = _model(spark, tables)
    requests = read_table(spark, tables, "api_requests")
    checked = RQ.validate_score_requests(requests)
    rows = RQ.expand_score_requests(requests, read_table(spark, tables, "place_index"), keep_names=True)
    rows = rows.join(codes.select(F.col("cidade").alias("city"), F.col("bairro").alias("neighborhood"),
                                  F.col("neighborhood_code").alias("code")), ["city", "neighborhood"], "left")
    feats = [F.col("season"), F.col("year"), F.col("month_sin"), F.col("month_cos"), F.col("day_sin"),
             F.col("day_cos"), F.col("shift")]
    x = F.array(*[F.coalesce((c.cast("double") - m) / (s if s > 0 else 1.0), F.lit(0.0))
                  for c, (m, s) in zip(feats, scaler)])
    ok = rows.where((F.col("status") == "ok") & F.col("code").isNotNull()).withColumn("x", x)
    scored = NN.predict_frame(ok.select("request_id", "orient", "city", "neighborhood", "day", "season", "shift",
                                        "code", "x"), params)
    rec = F.struct(F.col("day"), F.struct(F.col("city"), F.col("neighborhood")).alias("location"),
                   F.try_element_at(label_map(SHIFT_CODES), F.col("shift")).alias("shift"),
                   F.try_element_at(label_map(SEASON_CODES), F.col("season")).alias("season"),
                   safety_score(F.col("risk")).alias("score"))
    per = scored.groupBy("request_id", "orient").agg(F.sort_array(F.collect_list(rec)).alias("_r"))
    axes = F.struct(F.transform("_r", lambda r: r["day"]).alias("days"),
                    F.transform("_r", lambda r: r["location"]).alias("locations"),
                    F.transform("_r", lambda r: r["shift"]).alias("shifts"),
                    F.transform("_r", lambda r: r["season"]).alias("seasons"),
                    F.transform("_r", lambda r: r["score"]).alias("scores"))
    report = per.select("request_id", "orient", F.when(F.col("orient") == "RECORDS", F.col("_r")).alias("records"),
                        F.when(F.col("orient") != "RECORDS", axes).alias("axes"))
    absent = F.when(F.col("status") == "not_found", "not_found").when(
        (F.col("status") == "ok") & F.col("code").isNull(), "not_in_model")
    missing = rows.select("request_id", absent.alias("_absent")).where("_absent is not null").distinct()
    status = checked.join(missing, "request_id", "left").select(
        "request_id", F.coalesce("_absent", "status").alias("status"), "errors")
    return status.join(report, "request_id", "left").select("request_id", "status", "errors", "orient", "records",
                                                            "axes")


def _calendar(spark: SparkSession, first: date, days: int, scaler: list[tuple[float, float]]) -> pd.DataFrame:
    """Each shift of ``days`` days from ``first`` on, with its standardized date features: three rows a day."""
    dates = spark.range(days, numPartitions=1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"),
                                                      F.explode(F.array(*[F.lit(v) for v in SHIFT_CODES.values()])).alias("shift"))
    features = _features(F.col("day"), season(F.month("day")), F.col("shift"))
    return dates.withColumn("x", _standardized(features, scaler)).toPandas()


def risk_calendar(spark: SparkSession, tables: str, days: int = 365, start: date | None = None) -> DataFrame:
    """Predicted risk and safety score of every modeled neighborhood for each shift of the next ``days`` days.

    The start defaults to the day after the last one that the model was trained
    on, which is saved with it.
    """
    ship_package(spark)
    params, scaler, codes = _model(spark, tables)
    last_day = spark.read.parquet(f"{_model_dir(spark, tables)}/weights").first().last_day
    first = start or (last_day or date.today()) + timedelta(days=1)
    # The place table is small but each place expands to days × shifts rows: spread the places first
    # (an explicit partition count that adaptive execution keeps) so the predictions run in parallel.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = codes.select(F.col("neighborhood_code").alias("code"), "cidade", "bairro").repartition(parts, "code")
    out = NN.predict_dates(places, params, _calendar(spark, first, days, scaler))
    return out.select("cidade", "bairro", F.col("code").alias("neighborhood_code"), "day", "shift", "risk",
                      safety_score(F.col("risk")).alias("score"))


def ranked_tenths(pairs: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: the tenth, from 1, of each (``bairro``, ``periodo``) in descending order of ``by``."""
    order = [F.col(by).desc(), F.col("bairro"), F.col("periodo")]
    placed = group_row_number(pairs.withColumn("_all", F.lit(0)), ["_all"], order, "_place").drop("_all")
    total = placed.select(F.count(F.lit(1))).scalar()
    return placed.withColumn(name, F.ceil(10 * F.col("_place") / total).cast("int")).drop("_place")


def foreseen_incidents(scored: DataFrame, year: int) -> DataFrame:
    """How well a model fitted to the rows before ``year`` ranks the places and shifts of that year's incidents.

    Points, targets and the model come from earlier rows only. Every neighborhood
    of these rows and shift is ranked by its mean predicted risk over the year,
    and by its past incidents. Returns ``tenth`` (1: highest), its ``pairs``, and
    the year's incidents in that tenth of either ranking.
    """
    spark = scored.sparkSession
    ship_package(spark)
    past = scored.where(F.col("ano") < year).drop("pontos")
    past = write_table(attach_marginal_counts(past, NEIGHBORHOOD_DIMS), fresh_dir(spark, "past_rows"))
    points = sum((F.coalesce(F.col(f"n_{d}"), F.lit(0)) for d in NEIGHBORHOOD_DIMS), F.lit(0)).cast("long")
    codes = write_table(dense_codes(past, "bairro", "neighborhood_code"), fresh_dir(spark, "past_codes"))
    fitted = past.withColumn("pontos", points).drop(*[f"n_{d}" for d in NEIGHBORHOOD_DIMS]).join(codes, "bairro")
    params, scaler, _ = fit_risk_model(fitted)
    dates = _calendar(spark, date(year, 1, 1), (date(year + 1, 1, 1) - date(year, 1, 1)).days, scaler)
    places = codes.withColumnRenamed("neighborhood_code", "code").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "code")
    risk = NN.predict_dates(places, params, dates).groupBy("bairro", F.col("shift").alias("periodo")).agg(F.avg("risk").alias("risk"))

    def incidents(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bairro", "periodo").agg(F.count(F.lit(1)).alias(name))

    pairs = risk.join(incidents(past, "history"), ["bairro", "periodo"], "left").join(
        incidents(scored.where(F.col("ano") == year), "later"), ["bairro", "periodo"], "left").na.fill(0, ["history", "later"])
    pairs = write_table(pairs, fresh_dir(spark, "place_shifts"))
    by_model = ranked_tenths(pairs, "risk", "tenth").groupBy("tenth").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("later").alias("model_incidents"))
    by_history = ranked_tenths(pairs, "history", "tenth").groupBy("tenth").agg(F.sum("later").alias("history_incidents"))
    return by_model.join(by_history, "tenth")


def risk_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents of 2022 by tenth of places and shifts, as the risk model of earlier years and past counts rank them."""
    return foreseen_incidents(frequency_points_neighborhood(spark, tables), 2022)
