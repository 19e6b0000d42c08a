"""Analytics over stored model scores (logits per run, model and passenger).

A (run, model, passenger) may be scored more than once; the row with the
latest ``scored_at`` counts, ties going to the larger logit. Every resolution
below is a ``max`` over a struct, which Spark computes as a partial aggregate:
repeated rows and hot keys are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.functions import columns as C
from steerage.operators.running import running_totals

KEY = ["run_id", "model", R.ID]


def logits_to_labels(scores: DataFrame) -> DataFrame:
    """Probability and 0/1 label per stored row; null for a null or NaN logit."""
    known = C.is_known("logit")
    return scores.select(
        "run_id",
        "model",
        R.ID,
        F.when(known, C.sigmoid("logit")).alias("probability"),
        C.label_from_logit("logit").alias(R.LABEL),
    )


def resolved_logits(scores: DataFrame) -> DataFrame:
    """One usable logit per (run, model, passenger): latest scored_at, then larger logit."""
    usable = scores.where(C.is_known("logit"))
    latest = usable.groupBy(*KEY).agg(F.max(F.struct("scored_at", "logit")).alias("_w"))
    return latest.select(*KEY, F.col("_w.logit").alias("logit"))


def predictions(scores: DataFrame) -> DataFrame:
    """0/1 label per (run, model, passenger) from the resolved logit."""
    return resolved_logits(scores).select(*KEY, C.label_from_logit("logit").alias(R.LABEL))


def align_predictions(scores: DataFrame, models=R.FAMILIES) -> DataFrame:
    """One row per (run, passenger): each model's label side by side.

    Resolution and alignment happen in a single aggregate keyed by (run,
    passenger): the latest usable score of each model is a conditional max.
    """
    usable = C.is_known("logit")
    picks = [
        F.max(F.when((F.col("model") == m) & usable, F.struct("scored_at", "logit"))).alias(m) for m in models
    ]
    grouped = scores.groupBy("run_id", R.ID).agg(*picks)
    labels = [C.label_from_logit(F.col(f"{m}.logit")).alias(m) for m in models]
    complete = F.lit(True)
    for m in models:
        complete = complete & F.col(m).isNotNull()
    return grouped.select("run_id", R.ID, *labels).withColumn(
        "complete", F.coalesce(complete, F.lit(False))
    )


def vote_column(models=R.FAMILIES) -> F.Column:
    """1 when a strict majority of the models say 1."""
    total = sum((F.col(m) for m in models), F.lit(0))
    return (total * 2 > F.lit(len(models))).cast("int")


def majority_vote(aligned: DataFrame, models=R.FAMILIES) -> DataFrame:
    """Unweighted vote per (run, passenger) with every model's label present."""
    return aligned.where("complete").select("run_id", R.ID, vote_column(models).alias(R.LABEL))


def left_out_of_vote(aligned: DataFrame) -> DataFrame:
    """Passengers without all labels, so without a vote, per run."""
    return aligned.where(~F.col("complete"))


def true_labels(labelled: DataFrame) -> DataFrame:
    """The label of each labelled id; ids labelled both ways are left out."""
    per_id = labelled.groupBy(R.ID).agg(F.min(R.LABEL).alias("_lo"), F.max(R.LABEL).alias("_hi"))
    return per_id.where(F.col("_lo") == F.col("_hi")).select(R.ID, F.col("_lo").alias("truth"))


def holdout_accuracy(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Accuracy of each model's labels per scoring run over labelled passengers."""
    joined = predictions(scores).join(true_labels(labelled), R.ID, "inner")
    out = joined.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(R.LABEL) == F.col("truth")).alias("correct")
    )
    return out.withColumn("accuracy", F.col("correct") / F.col("n"))


def mean_log_loss(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mean binary cross-entropy of each model's logits per scoring run."""
    joined = resolved_logits(scores).join(true_labels(labelled), R.ID, "inner")
    loss = C.log_loss_from_logit("logit", "truth")
    return joined.groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def holdout_calibration(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mean predicted probability against the share of survivors, for each
    tenth of a model's passengers in a run, from the lowest logits (1) to the
    highest (10). Equal logits are ranked by passenger id."""
    group = ["run_id", "model"]
    joined = resolved_logits(scores).join(true_labels(labelled), R.ID, "inner").withColumn("rank", F.lit(1).cast("long"))
    sizes = joined.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(joined, group, ["logit", R.ID], ["rank"]).join(sizes, group)
    return ranked.groupBy(*group, F.expr("cast(10 * (rank - 1) div n + 1 as int)").alias("decile")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg(C.sigmoid("logit")).alias("mean_probability"),
        F.avg("truth").alias("survival_rate"),
    )


def ensemble_report(scores: DataFrame, labelled: DataFrame, models=R.FAMILIES) -> DataFrame:
    """Per run: each model's accuracy, the vote's and the majority-class rate,
    all on the passengers that every model labelled and that have a true label."""
    aligned = align_predictions(scores, models).where("complete")
    joined = aligned.join(true_labels(labelled), R.ID, "inner").withColumn("vote", vote_column(models))
    right = lambda c: F.avg((F.col(c) == F.col("truth")).cast("double")).alias(c)
    out = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[right(m) for m in models],
        right("vote"),
        F.avg(F.col("truth").cast("double")).alias("_pos"),
    )
    return out.withColumn("majority_rate", F.greatest(F.col("_pos"), 1 - F.col("_pos"))).drop("_pos")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Current score per (model, passenger): the latest usable logit of any run.

    Ties on scored_at go to the larger run, then the larger logit. The rule is
    a max, so merging is order-free: ``latest_scores(current ∪ updates)`` never
    lets an older arrival replace a newer score and repeats change nothing.
    """
    usable = scores.where(C.is_known("logit"))
    best = usable.groupBy("model", R.ID).agg(F.max(F.struct("scored_at", "run_id", "logit")).alias("_w"))
    return best.select("model", R.ID, "_w.run_id", "_w.logit", "_w.scored_at")


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new score rows into a current-score table."""
    cols = ["run_id", "model", R.ID, "logit", "scored_at"]
    return latest_scores(current.select(*cols).unionByName(updates.select(*cols)))


def majority_class_rate(labelled: DataFrame) -> DataFrame:
    """Rows, survivors, the more common label and its share (a tie gives 0)."""
    agg = labelled.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(R.LABEL) == 1).alias("survived"))
    majority = (F.col("survived") * 2 > F.col("rows")).cast("int")
    share = F.when(majority == 1, F.col("survived")).otherwise(F.col("rows") - F.col("survived")) / F.col("rows")
    return agg.select("rows", "survived", majority.alias("majority_label"), share.alias("majority_rate"))
