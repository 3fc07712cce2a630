"""Classifier life cycle: split, fit, tune, publish, score, serve and evaluate.

Jobs take ``(spark, table_dir)``. The split, the models and the prediction
store of one input folder live in one store under this run's shared folder,
so later jobs (scoring, lookups) reuse what earlier ones wrote.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import evaluation as EV
from reelspark.operators import mlp
from reelspark.operators.drift import feature_drift
from reelspark.operators.requests import distinct_records, parse_requests
from reelspark.operators.sequencing import consecutive_positions, rank_within
from reelspark.sources.models import ModelRegistry
from reelspark.sources.store import Store
from reelspark.sources.tables import FEATURE_COLUMNS, LABEL_COLUMN, read_stream_table, read_table
from reelspark.streaming.request_streams import score_request_stream

# The tuned parameter space: 3 x 2 x 2 x 2 x 2 = 48 points.
GRID = {
    "hidden_layers": ["50,50,50", "50,100,50", "100"],
    "activation": ["tanh", "relu"],
    "solver": ["sgd", "adam"],
    "alpha": [0.0001, 0.05],
    "learning_rate": ["constant", "adaptive"],
}

# The service's own setting: 50 tanh units, Adam, L2 penalty 0.05, adaptive rate.
SERVICE_SETTING = mlp.Setting(hidden=(50,), activation="tanh", solver="adam", alpha=0.05,
                              learning_rate="adaptive", learning_rate_init=0.001, max_iter=200)

GRID_MAX_ITER = 40
CV_FOLDS = 3
MODEL_NAME = "classifier"


def _store(spark: SparkSession, table_dir: str) -> Store:
    return Store.for_job(spark, "classifier", table_dir)


def _registry(spark: SparkSession, table_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, _store(spark, table_dir))


def grid_settings(max_iter: int = GRID_MAX_ITER, seed: int = 0) -> list[mlp.Setting]:
    keys = list(GRID)
    out = []
    for values in itertools.product(*[GRID[k] for k in keys]):
        p = dict(zip(keys, values))
        out.append(mlp.Setting(hidden=tuple(int(h) for h in p["hidden_layers"].split(",")),
                               activation=p["activation"], solver=p["solver"], alpha=p["alpha"],
                               learning_rate=p["learning_rate"], max_iter=max_iter, seed=seed))
    return out


# -- splitting -----------------------------------------------------------------

def split_assignment(records: DataFrame, seed: int = 42, test_share: float = 0.25) -> DataFrame:
    """(record_id, split): the ceil(share * n) records first in seeded hash order are 'test'.

    The order depends only on the seed and the record ids, never on the
    partitioning, so the same input always gives the same split.
    """
    n = records.count()
    n_test = math.ceil(test_share * n)
    keyed = records.select("record_id", F.xxhash64(F.lit(seed), F.col("record_id")).alias("_h"))
    pos = consecutive_positions(keyed, ["_h", "record_id"], "_pos")
    return pos.select("record_id", F.when(F.col("_pos") < n_test, F.lit("test")).otherwise(F.lit("train"))
                      .alias("split"))


def stratified_folds(rows: DataFrame, k: int = CV_FOLDS, seed: int = 42, label: str = LABEL_COLUMN) -> DataFrame:
    """``rows`` with ``fold`` in [0, k): within each class, seeded hash order dealt round-robin.

    Every fold gets each class's rows to within one row.
    """
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col("record_id")))
    ranked = rank_within(keyed, [label], ["_h", "record_id"], "_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")


def train_test_split(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    """Split the labelled records 75/25 and write the assignment table."""
    store = _store(spark, table_dir)
    table = f"split_seed{seed}"
    if store.exists(table):
        return store.read(table)
    return store.write_snapshot(split_assignment(read_table(spark, table_dir, "patient_records"), seed), table)


def split_records(spark: SparkSession, table_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train rows, test rows) of patient_records under the stored split."""
    records = read_table(spark, table_dir, "patient_records")
    split = train_test_split(spark, table_dir, seed)
    joined = records.join(split, "record_id")
    return (joined.where(F.col("split") == "train").drop("split"),
            joined.where(F.col("split") == "test").drop("split"))


# -- fitting -------------------------------------------------------------------

def mllib_pipeline(hidden: int = 50, seed: int = 42, max_iter: int = 25) -> Pipeline:
    """Assembler, standard scaler and MLlib's perceptron (sigmoid hidden layer, softmax output).

    Few L-BFGS iterations act as early stopping: more of them overfit the
    training split and lower the test AUC.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="_x", labelCol=LABEL_COLUMN, layers=[len(FEATURE_COLUMNS), hidden, 2],
                                       seed=seed, maxIter=max_iter, probabilityCol="_prob",
                                       rawPredictionCol="_rawpred", predictionCol="_pred")])


def pipeline_p0(model, df: DataFrame) -> DataFrame:
    """``df`` scored by an MLlib pipeline: p0 and p1 = 1 - p0."""
    out = model.transform(df.withColumn(LABEL_COLUMN, F.col(LABEL_COLUMN).cast("double"))
                          if LABEL_COLUMN in df.columns else df)
    p0 = vector_to_array(F.col("_prob"))[0]
    return out.withColumn("p0", p0).withColumn("p1", F.lit(1.0) - p0).drop("_raw", "_x", "_prob", "_rawpred", "_pred")


def mlp_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit one hidden layer of 50 units on the train rows; save it; test probabilities."""
    train, test = split_records(spark, table_dir)
    model = mllib_pipeline().fit(train.withColumn(LABEL_COLUMN, F.col(LABEL_COLUMN).cast("double")))
    _registry(spark, table_dir).save_pipeline(model, "mllib_classifier")
    return pipeline_p0(model, test).select("record_id", "p0", "p1")


def mlp_fit_options(spark: SparkSession, table_dir: str, setting: mlp.Setting = SERVICE_SETTING) -> DataFrame:
    """Fit the service setting (tanh, Adam, L2 0.05, adaptive rate) on train rows; test probabilities."""
    train, test = split_records(spark, table_dir)
    train = train.persist()
    model = mlp.fit(train, setting)
    train.unpersist()
    _registry(spark, table_dir).save(model, "service_setting")
    return mlp.score(model, test.select("record_id", *FEATURE_COLUMNS)).select("record_id", "p0", "p1")


def grid_search(spark: SparkSession, table_dir: str, max_iter: int = GRID_MAX_ITER) -> DataFrame:
    """Three-fold stratified cross-validated accuracy of every grid point on the train rows."""
    train, _ = split_records(spark, table_dir)
    return _grid_search(train, max_iter)


def _grid_search(train: DataFrame, max_iter: int) -> DataFrame:
    spark = train.sparkSession
    folded = stratified_folds(train).persist()
    settings = grid_settings(max_iter)
    bank = [s for s in settings for _ in range(CV_FOLDS)]
    holdout = [f for _ in settings for f in range(CV_FOLDS)]
    models = mlp.fit_bank(folded, bank, holdout, fold_col="fold")
    acc = mlp.bank_accuracy(models, holdout, folded, "fold")
    folded.unpersist()
    rows = []
    for j, s in enumerate(settings):
        mean_acc = sum(acc[j * CV_FOLDS:(j + 1) * CV_FOLDS]) / CV_FOLDS
        rows.append((",".join(str(h) for h in s.hidden), s.activation, s.solver, float(s.alpha),
                     s.learning_rate, mean_acc))
    best = max(range(len(rows)), key=lambda i: (rows[i][5], -i))
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "hidden_layers string, activation string, solver string, alpha double, learning_rate string, "
        "mean_accuracy double, is_best boolean")


def retrain_classifier(spark: SparkSession, table_dir: str, seed: int = 42,
                       max_iter: int = GRID_MAX_ITER) -> DataFrame:
    """Split, tune, refit the best point on all train rows, save and publish a new version."""
    registry = _registry(spark, table_dir)
    train, test = split_records(spark, table_dir, seed)
    train = train.persist()
    grid = _grid_search(train, max_iter)
    best = grid.where("is_best").first()
    setting = mlp.Setting(hidden=tuple(int(h) for h in best["hidden_layers"].split(",")),
                          activation=best["activation"], solver=best["solver"], alpha=best["alpha"],
                          learning_rate=best["learning_rate"], max_iter=2 * max_iter, seed=seed)
    model = mlp.fit(train, setting)
    version = registry.save(model, MODEL_NAME)
    registry.publish(MODEL_NAME, version)
    n_train = train.count()
    train.unpersist()
    scored = mlp.score(model, test.select("record_id", LABEL_COLUMN, *FEATURE_COLUMNS))
    test_auc = EV.auc_value(scored, LABEL_COLUMN, "p0", positive=0)
    return spark.createDataFrame(
        [(version, best["hidden_layers"], best["activation"], best["solver"], best["alpha"],
          best["learning_rate"], best["mean_accuracy"], n_train, test.count(), test_auc)],
        "model_version string, hidden_layers string, activation string, solver string, alpha double, "
        "learning_rate string, cv_accuracy double, train_rows bigint, test_rows bigint, test_auc double")


def deployed_model(spark: SparkSession, table_dir: str) -> tuple[mlp.Model, str]:
    """The published classifier of this input folder.

    If none is published yet, the service's own setting is fitted and published, so
    scoring never waits for a search over settings.
    """
    registry = _registry(spark, table_dir)
    version = registry.current(MODEL_NAME)
    if version is None:
        train = split_records(spark, table_dir)[0].persist()
        version = registry.save(mlp.fit(train, SERVICE_SETTING), MODEL_NAME)
        registry.publish(MODEL_NAME, version)
        train.unpersist()
    return registry.load(MODEL_NAME, version), version


# -- scoring and serving ---------------------------------------------------------

def predict_proba(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every labelled record scored by the deployed model."""
    model, version = deployed_model(spark, table_dir)
    records = read_table(spark, table_dir, "patient_records").select("record_id", *FEATURE_COLUMNS)
    return mlp.score(model, records).select("record_id", "p0", "p1", F.lit(version).alias("model_version"))


def model_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save the fitted MLlib pipeline under a version name, load it back, score every record with both."""
    registry = _registry(spark, table_dir)
    train, _ = split_records(spark, table_dir)
    model = mllib_pipeline().fit(train.withColumn(LABEL_COLUMN, F.col(LABEL_COLUMN).cast("double")))
    version = registry.save_pipeline(model, "mllib_classifier")
    loaded = registry.load_pipeline("mllib_classifier", version)
    records = read_table(spark, table_dir, "patient_records")
    saved = pipeline_p0(model, records).select("record_id", F.col("p0").alias("p0_saved"))
    again = pipeline_p0(loaded, records).select("record_id", F.col("p0").alias("p0_loaded"))
    return saved.join(again, "record_id")


def record_hash_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digest and short id of every valid scoring request; invalid ones are quarantined."""
    store = _store(spark, table_dir)
    valid, rejected = parse_requests(read_table(spark, table_dir, "patient_requests"))
    store.write_snapshot(rejected, "request_quarantine")
    return valid.select("request_id", "record_digest", "short_id")


def request_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the features of valid scoring requests have moved from the labelled records."""
    valid, _ = parse_requests(read_table(spark, table_dir, "patient_requests"))
    return feature_drift(read_table(spark, table_dir, "patient_records"), valid, FEATURE_COLUMNS)


PREDICTION_COLUMNS = ["record_digest", "short_id", "first_request_id", "p0", "p1", "model_version"]


def score_new(valid: DataFrame, model: mlp.Model, version: str, store: Store, table: str = "predictions") -> DataFrame:
    """Score the records of ``valid`` not yet stored for ``version`` and append them; returns the version's rows."""
    records = distinct_records(valid)
    if store.exists(table):
        stored = store.read(table).where(F.col("model_version") == version).select("record_digest")
        records = records.join(stored, "record_digest", "left_anti")
    scored = mlp.score(model, records).select(*PREDICTION_COLUMNS[:-1], F.lit(version).alias("model_version"))
    store.append_new(scored, table, ["model_version", "record_digest"])
    return store.read(table).where(F.col("model_version") == version).select(*PREDICTION_COLUMNS)


def score_requests_incremental(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score only records not stored yet for the deployed model; rerunning adds nothing."""
    model, version = deployed_model(spark, table_dir)
    valid, _ = parse_requests(read_table(spark, table_dir, "patient_requests"))
    return score_new(valid, model, version, _store(spark, table_dir))


def prediction_lookup(spark: SparkSession, table_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Stored predictions of the deployed model whose short id is among ``ids`` (default 0-99)."""
    wanted = list(range(100)) if ids is None else list(ids)
    stored = score_requests_incremental(spark, table_dir)
    return stored.where(F.col("short_id").isin(wanted)).select("short_id", "record_digest", "p0")


def model_swap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the early half of the requests with model A, switch to B, score the late half.

    Predictions are kept per model version; only the current version's are
    served, so A's predictions stop being served at the switch.
    """
    store = Store.for_job(spark, "model_swap", table_dir)
    registry = ModelRegistry(spark, store)
    train, _ = split_records(spark, table_dir)
    train = train.persist()
    a, b = mlp.fit_bank(train, [replace(SERVICE_SETTING, seed=1), replace(SERVICE_SETTING, seed=2)],
                        [None, None])
    train.unpersist()
    version_a, version_b = registry.save(a, "swap"), registry.save(b, "swap")
    requests = read_table(spark, table_dir, "patient_requests")
    cut = requests.agg(F.median("request_id").alias("m")).first()["m"]
    valid, _ = parse_requests(requests)
    registry.publish("swap", version_a)
    score_new(valid.where(F.col("request_id") <= cut), a, version_a, store)
    registry.publish("swap", version_b)
    score_new(valid.where(F.col("request_id") > cut), b, version_b, store)
    return servable_predictions(store, registry, "swap")


def servable_predictions(store: Store, registry: ModelRegistry, name: str) -> DataFrame:
    current = registry.current(name)
    return (store.read("predictions").where(F.col("model_version") == F.lit(current))
            .select("record_digest", "model_version", "p0", "p1"))


# -- files and samples -----------------------------------------------------------

def split_files_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write each split as headed CSV without ids and read it back with inferred types."""
    store = _store(spark, table_dir)
    records = read_table(spark, table_dir, "patient_records")
    split = train_test_split(spark, table_dir)
    joined = records.join(split, "record_id")
    out = None
    for name in ("train", "test"):
        path = f"{store.table_dir('split_files')}/{name}"
        (joined.where(F.col("split") == name).select(*FEATURE_COLUMNS, LABEL_COLUMN)
         .write.mode("overwrite").option("header", True).csv(path))
        back = spark.read.option("header", True).option("inferSchema", True).csv(path)
        back = back.select(F.lit(name).alias("split"), *back.columns)
        out = back if out is None else out.unionByName(back)
    return out


def last_patient_record(spark: SparkSession, table_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` records with the greatest record_id, with a JSON request body of their features."""
    records = read_table(spark, table_dir, "patient_records")
    last = records.orderBy(F.col("record_id").desc()).limit(n)
    return last.select("record_id", *FEATURE_COLUMNS,
                       F.to_json(F.struct(*FEATURE_COLUMNS)).alias("body"))


def file_positions(df: DataFrame, name: str = "position") -> DataFrame:
    """Rows of a Parquet-backed DataFrame numbered in file order (file path, then row in file)."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_ri"))
    return consecutive_positions(tagged, ["_f", "_ri"], name).drop("_f", "_ri")


def align_by_position(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair the i-th feature row with the i-th label row; files of unequal length are an error."""
    nf, nl = features.count(), labels.count()
    if nf != nl:
        raise ValueError(f"features have {nf} rows but labels {nl}")
    return file_positions(features).join(file_positions(labels), "position").select(
        "position", *FEATURE_COLUMNS, LABEL_COLUMN)


def roc_curve_of(scored: DataFrame) -> DataFrame:
    """ROC points of (label, score) rows, class 0 positive."""
    return EV.roc_curve(scored, "label", "score", positive=0)


def roc_auc_of(scored: DataFrame) -> DataFrame:
    """Trapezoid area and point count of (label, score) rows, class 0 positive."""
    return EV.roc_auc(scored, "label", "score", positive=0)


def stream_score_requests(spark: SparkSession, table_dir: str, store: Store | None = None) -> DataFrame:
    """Score arriving requests once per distinct record with the deployed model (checkpointed stream)."""
    model, version = deployed_model(spark, table_dir)
    store = store or Store.for_job(spark, "request_stream", table_dir)
    score_request_stream(read_stream_table(spark, table_dir, "patient_requests"), model, version, store)
    return spark.read.parquet(store.table_dir("stream_predictions")).select(
        "record_digest", "short_id", "first_request_id", "p0", "p1")
