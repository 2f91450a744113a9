"""Jobs that build model windows and score them with stored models."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, UNIT
from cyclewise.operators import layout as L
from cyclewise.operators import model as md
from cyclewise.operators import readings as rd
from cyclewise.operators import sequences as sq
from cyclewise.operators.features import FEATURE_LAG, MAX_RUL, feature_rows
from cyclewise.operators.metrics import error_summary
from cyclewise.operators.risk import classify_risk, with_risk_score
from cyclewise.operators.ordering import rank_desc_then_key
from cyclewise.operators.rescoring import known_windows
from cyclewise.plans.readings import current, feature_names
from cyclewise.session import checkpoint, new_run_dir
from cyclewise.sources import model_store, tables

DEFAULT_MODEL = "rul-seq-2026.02.0"


def split_current(spark, folder, split):
    """Current readings of one split."""
    return current(spark, folder, split)


def split_keys(spark, folder, split):
    """Current versions of the split's engine cycles, key columns only."""
    raw = tables.readings(spark, folder).where(F.col("split") == split)
    return rd.current_readings(raw.select(UNIT, CYCLE, "split", "received_at", "reading_id"))


def sliding_sequences(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH, split: str = "train") -> DataFrame:
    """Every 30-row window of the split's engines, labelled by its last row."""
    seqs = sq.sliding_sequences(split_current(spark, folder, split), length, names=feature_names(spark, folder))
    return seqs.select(UNIT, CYCLE, "sequence", "label")


def next_step_sequences(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH, split: str = "train") -> DataFrame:
    """Every 30-row window with a following row, labelled by that row."""
    return sq.next_step_sequences(split_current(spark, folder, split), length, names=feature_names(spark, folder))


def ordered_split(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH, val_split: float = sq.VAL_SPLIT) -> DataFrame:
    """Position and train/validation subset of every training window."""
    return sq.ordered_split(split_current(spark, folder, "train"), length, val_split,
                            keys=split_keys(spark, folder, "train"))


def trim_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The last k steps of every scoring request's history."""
    return sq.trim_sequences(tables.requests(spark, folder))


def latest_features(spark: SparkSession, folder: str, names=None, length: int = sq.SEQUENCE_LENGTH) -> DataFrame:
    """Feature rows of each engine's tail: the last ``length`` rows and the
    rows their rolling features look back on. Older history is dropped right
    after indexing, so scoring the fleet's current state does not compute
    features for whole histories."""
    names = names or feature_names(spark, folder)
    rows = feature_rows(current(spark, folder), MAX_RUL, names=names, tail_rows=length + FEATURE_LAG)
    return rows.where(~F.col(L.HALO))


def latest_window(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH) -> DataFrame:
    """Every engine's most recent 30 input vectors, oldest first."""
    return sq.latest_window(latest_features(spark, folder, length=length), length)


def _write_with_meta(df: DataFrame, target: str, meta: dict) -> None:
    df.write.mode("overwrite").parquet(f"{target}/windows")
    spark = df.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{target}/meta")


def prepare_training_sequences(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH,
                               max_rul: int = MAX_RUL, val_split: float = sq.VAL_SPLIT,
                               target: str | None = None) -> DataFrame:
    """Write labelled training windows with their subset, plus the feature list
    and window length they were built with; return the windows read back."""
    names = feature_names(spark, folder)
    target = target or new_run_dir(spark, "training_windows")
    windows = sq.training_windows(split_current(spark, folder, "train"), length, max_rul, val_split, names,
                                  keys=split_keys(spark, folder, "train"))
    _write_with_meta(windows.select(UNIT, CYCLE, "sequence", "label", "subset", "seq_index"), target,
                     {"feature_names": names, "sequence_length": length, "max_rul": max_rul})
    return spark.read.parquet(f"{target}/windows").select(UNIT, CYCLE, "sequence", "label", "subset")


def test_windows(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH, max_rul: int = MAX_RUL) -> DataFrame:
    """Every test-engine window, labelled from true remaining life where known."""
    names = feature_names(spark, folder)
    seqs = sq.sliding_sequences(split_current(spark, folder, "test"), length, max_rul,
                                truth=tables.truth(spark, folder), names=names)
    return seqs.select(UNIT, CYCLE, "sequence", "label", "has_truth")


def prepare_test_sequences(spark: SparkSession, folder: str, length: int = sq.SEQUENCE_LENGTH,
                           max_rul: int = MAX_RUL, target: str | None = None) -> DataFrame:
    """Write test windows labelled from true remaining life; return them read back."""
    target = target or new_run_dir(spark, "test_windows")
    _write_with_meta(test_windows(spark, folder, length, max_rul), target,
                     {"feature_names": feature_names(spark, folder), "sequence_length": length, "max_rul": max_rul})
    return spark.read.parquet(f"{target}/windows")


# Model jobs -----------------------------------------------------------------

def load_model(spark: SparkSession, folder: str, model_version: str | None = None,
               store: str | None = None) -> model_store.SequenceModel:
    """A model's tensors and configuration, loaded on the driver.

    It comes from the model store ``store`` (the newest unless named), or
    from the landed registry.
    """
    if store:
        return model_store.open_store(spark, store, model_version)
    model_version = model_version or DEFAULT_MODEL
    return model_store.load(tables.registry(spark, folder), tables.weights(spark, folder), model_version)


def model_store_round_trip(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Save every registered model to a store, check what it holds and return the stored tensors."""
    store = store or new_run_dir(spark, "model_store")
    model_store.save(tables.registry(spark, folder), tables.weights(spark, folder), store)
    return model_store.checked_tensors(spark, store)


def score_sequences(spark: SparkSession, folder: str, model_version: str | None = None, store: str | None = None) -> DataFrame:
    """Predict every engine's RUL from its latest full window."""
    model = load_model(spark, folder, model_version, store)
    length = model.sequence_length
    windows = sq.latest_window(latest_features(spark, folder, model.config.get("feature_names"), length), length)
    full = windows.where(F.col("n_steps") == model.sequence_length)
    return md.predict(full, model, "window", keep=[UNIT, "last_cycle"])


def maintenance_priorities(spark: SparkSession, folder: str, model_version: str | None = None,
                           store: str | None = None) -> DataFrame:
    """Which engines need maintenance first: score, grade at uncertainty 0.2, rank."""
    # One row per engine: cut the lineage so ranking, which reads its input
    # more than once, does not recompute features and the network.
    scored = checkpoint(score_sequences(spark, folder, model_version, store).where(F.col("predicted_rul").isNotNull()))
    graded = with_risk_score(classify_risk(scored.withColumn("uncertainty", F.lit(None).cast("double"))))
    ranked = rank_desc_then_key(graded, "risk_score", UNIT)
    return ranked.select("rank", UNIT, "last_cycle", "predicted_rul", "risk_label", "action_label", "risk_score").orderBy("rank")


def evaluate_model_on_test(spark: SparkSession, folder: str, model_version: str | None = None,
                           target: str | None = None, store: str | None = None) -> DataFrame:
    """Error of a stored model on every test window; risk counts are written beside it."""
    model = load_model(spark, folder, model_version, store)
    length = model.sequence_length
    rows = sq.scoring_rows(split_current(spark, folder, "test"), tables.truth(spark, folder), length,
                           int(model.config.get("max_rul") or MAX_RUL), model.config.get("feature_names"))
    scored = md.predict_rows(rows, model, length, "all")
    target = target or new_run_dir(spark, "test_evaluation")
    scored.write.mode("overwrite").parquet(f"{target}/predictions")
    scored = spark.read.parquet(f"{target}/predictions")
    graded = classify_risk(scored.withColumn("uncertainty", F.lit(None).cast("double")))
    graded.groupBy("risk_label").count().write.mode("overwrite").parquet(f"{target}/risk_counts")
    errors = scored.select((F.col("predicted_rul") - F.col("label")).alias("error"))
    return error_summary(errors).select(F.lit(model.version).alias("model_version"), "n", "mse", "mae", "rmse")


def rescore_predictions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score every stored prediction again with its own model, from the readings that had arrived when it was made.

    rescored_rul is NULL where fewer than a full window was known, a value in
    it is missing, or the model is not registered. Models are loaded one at a time.
    """
    target = target or new_run_dir(spark, "rescored")
    stored = tables.predictions(spark, folder)
    columns = [c for c in stored.columns if c != "prediction_id"]
    # a prediction sent again keeps its id
    stored = stored.groupBy("prediction_id").agg(F.max(F.struct(*columns)).alias("p")).select("prediction_id", "p.*")
    names = feature_names(spark, folder)
    windows = known_windows(stored, tables.readings(spark, folder), target, names=names, keep=("model_version",))
    scored = []
    for row in tables.registry(spark, folder).select("model_version").distinct().orderBy("model_version").collect():
        model = load_model(spark, folder, row["model_version"])
        own = windows.where((F.col("model_version") == model.version) & (F.col("n_steps") == sq.SEQUENCE_LENGTH))
        order = [names.index(n) for n in model.config["feature_names"] or names]
        if order != list(range(len(names))):
            own = own.withColumn("window", F.transform("window", lambda v: F.array(*[v[i] for i in order])))
        md.predict(own, model, "window", keep=["prediction_id"], output="rescored_rul").write.mode("overwrite").parquet(
            f"{target}/scores/model={len(scored)}")
        scored.append(model.version)
    scores = spark.read.parquet(f"{target}/scores") if scored else spark.createDataFrame([], "prediction_id long, rescored_rul double")
    return (
        stored.join(windows.select("prediction_id", "last_cycle", "n_steps"), "prediction_id")
        .join(scores.select("prediction_id", "rescored_rul"), "prediction_id", "left")
        .select("prediction_id", UNIT, "model_version", "last_cycle", "n_steps", "predicted_rul", "rescored_rul")
    )
