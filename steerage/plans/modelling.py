"""Model jobs: fit, score, early-stop, benchmark and refit the three model
families (logistic regression, boosted trees, tabular transformer) on the
prepared passenger features.

Fitted models are saved under the session's shared folder, keyed by the
settings and a fingerprint of the training rows, so jobs that need the same
model (for example inference after training, or the refit vote) load it
instead of training again.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from steerage import recipe as R
from steerage.operators import encode, leafwise, linear, search, split, transformer, trees
from steerage.plans.passengers import prepared
from steerage.session import path_exists, run_dir, stable_dir
from steerage.sources.params import tuned_parameters
from steerage.sources.sinks import write_predictions, write_table
from steerage.sources.tables import read_table


# ---------------------------------------------------------------- shared steps


def fingerprint(df: DataFrame) -> str:
    """Order-free digest of a DataFrame's rows (row count and hash sum)."""
    h = F.pmod(F.xxhash64(*df.columns), F.lit(2147483647))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return f"{row['n']}-{row['s']}"


def _key(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


def holdout_split(features: DataFrame, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(fit rows, holdout rows) of the labelled part, stratified by label."""
    folder = run_dir(features.sparkSession, "holdout")
    write_table(split.stratified_split(encode.training_rows(features), fraction=fraction, seed=seed), folder)
    marked = features.sparkSession.read.parquet(folder)
    return marked.where(F.col("split") == "train").drop("split"), marked.where(F.col("split") == "holdout").drop("split")


# ------------------------------------------------------------ logistic regression


def design_with_label(rows: DataFrame, scaler, vocab) -> DataFrame:
    slots = [scaler.column(c) for c in scaler.means]
    for f in vocab.values:
        slots += vocab.one_hot(f)
    return rows.select(R.ID, R.PART, R.LABEL, F.array(*slots).alias("features"))


def fit_linear(features: DataFrame, fit_rows: DataFrame, C: float = linear.TUNED_C) -> tuple:
    """Encoders fitted on all labelled rows; weights fitted on ``fit_rows``."""
    train = encode.training_rows(features)
    scaler, vocab = encode.Standardizer.fit(train), encode.Vocabulary.fit(train)
    fit = linear.fit_logistic(design_with_label(fit_rows, scaler, vocab), encode.design_terms(scaler, vocab), C)
    return fit, scaler, vocab


def fit_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weight of the tuned L2 logistic regression on the labelled design matrix."""
    features = prepared(spark, base_dir)
    fit, _, _ = fit_linear(features, encode.training_rows(features))
    return fit.weights(spark)


def score_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and label of every row to predict, from the tuned logistic regression."""
    features = prepared(spark, base_dir)
    fit, scaler, vocab = fit_linear(features, encode.training_rows(features))
    rows = features.where(F.col(R.PART) == R.PREDICT)
    return fit.score(design_with_label(rows, scaler, vocab))


def tune_logistic_regression(
    spark: SparkSession, base_dir: str, n_trials: int = 30, seed: int = 42, parallelism: int = 4
) -> DataFrame:
    """Seeded random search of the linear model's penalty: each drawn trial is
    fitted on the training side of the stratified holdout and scored by
    holdout accuracy; one row per trial in trial order, a failed one with its error."""
    features = prepared(spark, base_dir)
    train = encode.training_rows(features)
    scaler, vocab = encode.Standardizer.fit(train), encode.Vocabulary.fit(train)
    fit_rows, holdout = holdout_split(features)
    design_fit = design_with_label(fit_rows, scaler, vocab).persist()
    design_hold = design_with_label(holdout, scaler, vocab).persist()
    terms = encode.design_terms(scaler, vocab)
    width = len(terms)
    previous: list[linear.LinearFit] = []

    def evaluate(params: dict) -> float:
        fit = linear.fit_logistic(design_fit, terms, float(params["C"]), start=previous[-1] if previous else None)
        previous.append(fit)
        z = fit.logit([F.col("features")[i] for i in range(width)])
        hit = ((z > 0).cast("int") == F.col(R.LABEL)).cast("double")
        return design_hold.agg(F.avg(hit)).first()[0]

    space = read_table(spark, base_dir, "search_space")
    drawn = search.draw_trials(spark, space, "logistic_regression", n_trials, seed)
    results = search.run_trials(drawn, evaluate, parallelism)
    design_fit.unpersist()
    design_hold.unpersist()
    rows = [
        (n, "logistic_regression", float(p["C"]), p.get("solver"), state, value, error)
        for n, p, state, value, error in results
    ]
    schema = StructType(
        [StructField("number", IntegerType()), StructField("family", StringType()), StructField("C", DoubleType()),
         StructField("solver", StringType()), StructField("state", StringType()), StructField("value", DoubleType()),
         StructField("error", StringType())]
    )
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- boosted trees


def _tree_model(spark, fit_rows: DataFrame, vocab: encode.Vocabulary, settings: trees.TreeSettings):
    key = _key("counted trees", vars(settings), vocab.values, fingerprint(fit_rows))
    path = stable_dir(spark, "models", f"trees_{key}")
    if path_exists(spark, os.path.join(path, "inputs", "_SUCCESS")):
        return leafwise.LeafwiseModel.load(spark, path)
    model = trees.fit_trees(fit_rows, vocab, settings)
    if not path_exists(spark, path):  # what a stopped save left behind stays where it is
        model.save(spark, path)
    return model


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned boosted trees fitted on the training side of the holdout, labelling the holdout rows."""
    features = prepared(spark, base_dir)
    vocab = encode.Vocabulary.fit(encode.training_rows(features))
    fit_rows, holdout = holdout_split(features)
    model = _tree_model(spark, fit_rows, vocab, trees.TreeSettings())
    return model.score(holdout, keep=(R.ID, R.LABEL))


def boosted_trees_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best round, rounds run and best holdout log loss of trees stopped after 100 idle rounds."""
    features = prepared(spark, base_dir)
    vocab = encode.Vocabulary.fit(encode.training_rows(features))
    fit_rows, holdout = holdout_split(features)
    stop = trees.fit_trees_early_stopping(fit_rows, holdout, vocab)
    schema = StructType(
        [StructField("best_round", IntegerType()), StructField("rounds_run", IntegerType()),
         StructField("best_loss", DoubleType())]
    )
    return spark.createDataFrame([(stop.best_round, stop.rounds_run, stop.best_loss)], schema)


def score_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned boosted trees fitted on all labelled rows, labelling every row to predict."""
    features = prepared(spark, base_dir)
    train = encode.training_rows(features)
    vocab = encode.Vocabulary.fit(train)
    model = _tree_model(spark, train, vocab, trees.TreeSettings())
    scored = model.score(features.where(F.col(R.PART) == R.PREDICT))
    return scored.withColumnRenamed("predicted", R.LABEL)


# ------------------------------------------------------------------ transformer


def _packed(features: DataFrame) -> tuple[DataFrame, encode.Vocabulary]:
    train = encode.training_rows(features)
    scaler, vocab = encode.Standardizer.fit(train), encode.Vocabulary.fit(train)
    return encode.pack_model_inputs(features, scaler, vocab), vocab


def vocabulary_sizes(vocab: encode.Vocabulary) -> list[int]:
    return [max(vocab.cardinality(f), 1) for f in vocab.values]


_WEIGHTS = StructType([StructField("weights", BinaryType()), StructField("history", StringType())])


def _net_model(spark, packed_fit: DataFrame, vocab, settings: transformer.NetSettings, all_rows: bool = False) -> transformer.TrainedNet:
    """Load the network trained with these settings on these rows, or train and save it.

    Weights are stored as one Parquet row (bytes and the history as JSON), so
    the cache works on any file system Spark can write to. At most about
    ``transformer.TRAINING_ROWS`` of the rows are fitted on, unless ``all_rows``.
    """
    if all_rows:
        settings = transformer.spread_over_cores(settings, packed_fit)
    else:
        packed_fit = transformer.bounded(packed_fit)
    key = _key("net", vars(settings), vocabulary_sizes(vocab), fingerprint(packed_fit))
    path = stable_dir(spark, "models", f"net_{key}")
    shape = settings.shape(len(R.NUMERIC_FEATURES), vocabulary_sizes(vocab))
    stored = load_net(spark, path, shape)
    if stored is not None:
        return stored
    net = transformer.fit_net(packed_fit, vocabulary_sizes(vocab), settings)
    save_net(spark, net, path)
    return net


def save_net(spark: SparkSession, net: transformer.TrainedNet, path: str) -> None:
    """Write a network's weights and history as one Parquet row."""
    blob = net.flat.astype(np.float32).tobytes()
    spark.createDataFrame([(bytearray(blob), json.dumps(net.history))], _WEIGHTS).write.mode("append").parquet(path)


def load_net(spark: SparkSession, path: str, shape) -> transformer.TrainedNet | None:
    """A network written by ``save_net``, or None if there is none."""
    try:
        row = spark.read.schema(_WEIGHTS).parquet(path).first()
    except AnalysisException:
        row = None
    if row is None:
        return None
    return transformer.TrainedNet(shape, np.frombuffer(row["weights"], dtype=np.float32).copy(), json.loads(row["history"]))


def train_tabular_transformer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the tuned transformer on all labelled rows for 30 epochs; return
    each epoch's mean training loss and the final training accuracy."""
    features = prepared(spark, base_dir)
    packed, vocab = _packed(features)
    fit_rows = packed.where(F.col(R.PART) == R.TRAIN)
    net = _net_model(spark, fit_rows, vocab, transformer.NetSettings(), all_rows=True)
    _, accuracy = transformer.evaluate(net, fit_rows)
    rows = [(h["epoch"], float(h["train_loss"]), accuracy if h is net.history[-1] else None) for h in net.history]
    schema = StructType(
        [StructField("epoch", IntegerType()), StructField("train_loss", DoubleType()),
         StructField("train_accuracy", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def transformer_batch_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logit and label (1 when the logit is above 0) of every row to predict."""
    features = prepared(spark, base_dir)
    packed, vocab = _packed(features)
    net = _net_model(spark, packed.where(F.col(R.PART) == R.TRAIN), vocab, transformer.NetSettings())
    scored = transformer.logits(net, packed.where(F.col(R.PART) == R.PREDICT), keep=(R.ID,))
    return scored.select(R.ID, "logit", (F.col("logit") > 0).cast("int").alias(R.LABEL))


def transformer_validation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch training loss and holdout loss and accuracy, stopping after 5 idle epochs."""
    features = prepared(spark, base_dir)
    train = encode.training_rows(features)
    scaler, vocab = encode.Standardizer.fit(train), encode.Vocabulary.fit(train)
    fit_rows, holdout = (encode.pack_model_inputs(rows, scaler, vocab) for rows in holdout_split(features))
    settings = transformer.spread_over_cores(transformer.NetSettings(), fit_rows)
    net = transformer.fit_net(fit_rows, vocabulary_sizes(vocab), settings, validation=holdout, patience=5)
    schema = StructType(
        [StructField("epoch", IntegerType()), StructField("train_loss", DoubleType()),
         StructField("val_loss", DoubleType()), StructField("val_accuracy", DoubleType())]
    )
    rows = [(h["epoch"], float(h["train_loss"]), h["val_loss"], h["val_accuracy"]) for h in net.history]
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------- three families


@dataclass
class FittedFamilies:
    """The three fitted families and the encoders their inputs need."""

    scaler: encode.Standardizer
    vocab: encode.Vocabulary
    linear: linear.LinearFit
    trees: leafwise.LeafwiseModel
    net: transformer.TrainedNet

    def label(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """Each family's 0/1 label for every row of ``rows`` (prepared
        features), in one chained pass: the linear logit is a column
        expression, the trees a ``pandas_udf``, the network a ``mapInPandas``."""
        lin = self.linear.logit(encode.design_slots(self.scaler, self.vocab))
        step = rows.withColumn("logistic_regression", (lin > 0).cast("int"))
        step = trees.with_tree_probability(self.trees, step, "_tree_p")
        step = step.withColumn("lightgbm", (F.col("_tree_p") > 0.5).cast("int"))
        x_num, x_cat = encode.network_inputs(self.scaler, self.vocab)
        packed = step.select(*keep, "lightgbm", "logistic_regression", x_num.alias("x_num"), x_cat.alias("x_cat"))
        scored = transformer.logits(self.net, packed, keep=(*keep, "lightgbm", "logistic_regression"))
        return scored.select(
            *keep, (F.col("logit") > 0).cast("int").alias("ft_transformer"), "lightgbm", "logistic_regression"
        )


def fit_families(spark: SparkSession, features: DataFrame, fit_rows: DataFrame, settings: dict | None = None) -> FittedFamilies:
    """Fit the three families on all of ``fit_rows``; encoders come from all labelled rows.

    The trees' many small jobs and the network's few long ones run side by side.
    """
    settings = settings or {}
    train = encode.training_rows(features)
    scaler, vocab = encode.Standardizer.fit(train), encode.Vocabulary.fit(train)
    lin = linear.fit_logistic(
        design_with_label(fit_rows, scaler, vocab), encode.design_terms(scaler, vocab),
        settings.get("C", linear.TUNED_C),
    )
    packed = encode.pack_model_inputs(fit_rows, scaler, vocab)
    with ThreadPoolExecutor(max_workers=2) as pool:
        tree_model = pool.submit(_tree_model, spark, fit_rows, vocab, settings.get("trees", trees.TreeSettings()))
        net = pool.submit(_net_model, spark, packed, vocab, settings.get("net", transformer.NetSettings()), True)
        return FittedFamilies(scaler, vocab, lin, tree_model.result(), net.result())


def holdout_model_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy on one stratified holdout of each family, their vote and the majority class."""
    features = prepared(spark, base_dir)
    fit_rows, holdout = holdout_split(features)
    families = fit_families(spark, features, fit_rows)
    labelled = families.label(holdout, [R.ID, R.LABEL])
    vote = ((F.col("ft_transformer") + F.col("lightgbm") + F.col("logistic_regression")) >= 2).cast("int")
    hit = lambda c: F.avg((c == F.col(R.LABEL)).cast("double"))
    row = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(R.LABEL).alias("pos"),
        *[hit(F.col(m)).alias(m) for m in R.FAMILIES],
        hit(vote).alias("vote"),
    ).first()
    n, pos = row["n"], row["pos"] or 0
    rows = [(m, n, row[m]) for m in (*R.FAMILIES, "vote")]
    rows.append(("majority", n, (max(pos, n - pos) if pos * 2 != n else n - pos) / n if n else None))
    schema = StructType(
        [StructField("model", StringType()), StructField("rows", LongType()), StructField("accuracy", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def _settings_from_document(spark: SparkSession, base_dir: str, file_id: int | None) -> dict:
    """Model settings from one tuned-parameter document (tuned values when
    ``file_id`` is None). Raises when no document is readable at all."""
    params = tuned_parameters(read_table(spark, base_dir, "param_files"), read_table(spark, base_dir, "search_space"))
    if file_id is None:
        return {}
    chosen = {
        (r["family"], r["param"]): r["value"]
        for r in params.where(F.col("file_id") == file_id).collect()
        if r["value"] is not None
    }
    if not chosen:
        raise ValueError(f"no readable parameters in file {file_id}")

    def num(family, name, default):
        return chosen.get((family, name), default)

    tuned_net, tuned_trees = transformer.TUNED_NET, trees.TUNED_TREES
    net = transformer.NetSettings(
        embed_dim=int(num("ft_transformer", "embed_dim", tuned_net["embed_dim"])),
        num_heads=int(num("ft_transformer", "num_heads", tuned_net["num_heads"])),
        ff_dim_factor=int(num("ft_transformer", "ff_dim_factor", tuned_net["ff_dim_factor"])),
        num_layers=int(num("ft_transformer", "num_layers", tuned_net["num_layers"])),
        lr=num("ft_transformer", "lr", tuned_net["lr"]),
        weight_decay=num("ft_transformer", "weight_decay", tuned_net["weight_decay"]),
        dropout=num("ft_transformer", "dropout", tuned_net["dropout"]),
    )
    tree = trees.TreeSettings(
        rounds=int(num("lightgbm", "n_estimators", tuned_trees["n_estimators"])),
        learning_rate=num("lightgbm", "learning_rate", tuned_trees["learning_rate"]),
        max_depth=int(num("lightgbm", "max_depth", tuned_trees["max_depth"])),
        feature_fraction=num("lightgbm", "colsample_bytree", tuned_trees["colsample_bytree"]),
        min_rows_per_leaf=int(num("lightgbm", "min_child_samples", tuned_trees["min_child_samples"])),
    )
    return {"net": net, "trees": tree, "C": num("logistic_regression", "C", linear.TUNED_C)}


def refit_predict_vote(spark: SparkSession, base_dir: str, file_id: int | None = None) -> DataFrame:
    """Refit the three tuned models on all labelled rows, label every row to
    predict with each, and vote (label 1 when at least two say 1).

    Writes one prediction CSV folder per model and one for the vote, and
    returns the labels. Parameters come from document ``file_id`` when given,
    else the tuned values; the job stops if no parameter document is readable.
    """
    settings = _settings_from_document(spark, base_dir, file_id)
    features = prepared(spark, base_dir)
    families = fit_families(spark, features, encode.training_rows(features), settings)
    predict = features.where(F.col(R.PART) == R.PREDICT)
    labelled = families.label(predict, [R.ID])
    vote = ((F.col("ft_transformer") + F.col("lightgbm") + F.col("logistic_regression")) >= 2).cast("int")
    out = labelled.withColumn(R.LABEL, vote)
    folder = run_dir(spark, "refit_predict_vote")
    out.write.mode("errorifexists").parquet(os.path.join(folder, "labels"))
    written = spark.read.parquet(os.path.join(folder, "labels"))
    for name in R.FAMILIES:
        write_predictions(written.select(R.ID, F.col(name).alias(R.LABEL)), os.path.join(folder, name))
    write_predictions(written, os.path.join(folder, "vote"))
    return written.select(R.ID, *R.FAMILIES, R.LABEL)


def leafwise_boosted_trees(spark: SparkSession, base_dir: str, rounds: int = 100) -> DataFrame:
    """Trees grown best leaf first, with L1 and L2 penalties, fitted on the training
    side of the holdout and labelling the holdout rows. By 100 rounds the holdout
    loss has stopped falling."""
    features = prepared(spark, base_dir)
    vocab = encode.Vocabulary.fit(encode.training_rows(features))
    fit_rows, holdout = holdout_split(features)
    model = leafwise.fit_leafwise(fit_rows, vocab, leafwise.LeafwiseSettings(rounds=rounds))
    return model.score(holdout, keep=(R.ID, R.LABEL))
