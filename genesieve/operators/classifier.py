"""A pathogenicity score learnt from ClinVar labels.

Each variant key of dbNSFP gets features from its own damage-prediction rows
(share of damaging votes, cohort frequencies) and from its consequence rows
(most severe impact, kind of consequence), all aggregated per key with
partial aggregation.  Keys that ClinVar calls pathogenic are positives and
keys it calls benign are negatives; keys with both labels or neither are left
out.  A logistic regression from Spark ML is trained on the labelled keys
outside a held-out set and scores every key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import KEY

# Consequence terms that usually change or remove the protein.
LOSS_OF_FUNCTION_TERMS = [
    "stop_gained",
    "frameshift_variant",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "start_lost",
    "stop_lost",
    "transcript_ablation",
]
MISSENSE_TERMS = ["missense_variant", "inframe_insertion", "inframe_deletion", "protein_altering_variant"]

FEATURES = [
    "ratio_mean",
    "ratio_max",
    "ratio_missing",
    "votes_total",
    "af_twinsuk",
    "af_alspac",
    "af_uk10k",
    "af_max",
    "af_missing",
    "impact_high",
    "impact_moderate",
    "impact_low",
    "lof",
    "missense",
    "n_transcripts",
    "has_consequence",
]


def clinvar_labels(clinvar: DataFrame) -> DataFrame:
    """Per key: 1 when some row is pathogenic and none benign, 0 for the
    reverse; keys with both or neither are not returned."""
    per_key = clinvar.groupBy(*KEY).agg(
        F.max(C.is_pathogenic("clin_sig").cast("int")).alias("p"),
        F.max(C.is_benign("clin_sig").cast("int")).alias("b"),
    )
    return per_key.where(F.col("p") != F.col("b")).select(*KEY, F.col("p").cast("double").alias("label"))


def key_features(dbnsfp: DataFrame, consequences: DataFrame) -> DataFrame:
    """One feature row per distinct dbNSFP key."""
    scores = dbnsfp.select(
        *KEY,
        C.damage_ratio("DamagePredCount").alias("ratio"),
        C.parse_decimal(F.get(F.split("DamagePredCount", "_"), 1)).alias("total"),
        "TWINSUK_AF",
        "ALSPAC_AF",
        "UK10K_AF",
    )
    s = scores.groupBy(*KEY).agg(
        F.avg("ratio").alias("ratio_mean"),
        F.max("ratio").alias("ratio_max"),
        F.max("total").alias("votes_total"),
        F.max("TWINSUK_AF").alias("af_twinsuk"),
        F.max("ALSPAC_AF").alias("af_alspac"),
        F.max("UK10K_AF").alias("af_uk10k"),
    )
    terms = F.col("consequence")
    csq = consequences.select(
        *KEY,
        C.impact_rank("vep_impact").alias("rank"),
        F.arrays_overlap(terms, F.array(*[F.lit(t) for t in LOSS_OF_FUNCTION_TERMS])).cast("int").alias("lof"),
        F.arrays_overlap(terms, F.array(*[F.lit(t) for t in MISSENSE_TERMS])).cast("int").alias("missense"),
        "ensembl_transcript_id",
    )
    k = csq.groupBy(*KEY).agg(
        F.min("rank").alias("best_rank"),
        F.max("lof").alias("lof"),
        F.max("missense").alias("missense"),
        F.countDistinct("ensembl_transcript_id").alias("n_transcripts"),
    )
    joined = s.join(k, KEY, "left")
    af_max = F.greatest("af_twinsuk", "af_alspac", "af_uk10k")
    return joined.select(
        *KEY,
        F.coalesce("ratio_mean", F.lit(0.0)).alias("ratio_mean"),
        F.coalesce("ratio_max", F.lit(0.0)).alias("ratio_max"),
        F.col("ratio_mean").isNull().cast("double").alias("ratio_missing"),
        F.log1p(F.coalesce("votes_total", F.lit(0.0))).alias("votes_total"),
        F.log10(F.coalesce("af_twinsuk", F.lit(0.0)) + 1e-6).alias("af_twinsuk"),
        F.log10(F.coalesce("af_alspac", F.lit(0.0)) + 1e-6).alias("af_alspac"),
        F.log10(F.coalesce("af_uk10k", F.lit(0.0)) + 1e-6).alias("af_uk10k"),
        F.log10(F.coalesce(af_max, F.lit(0.0)) + 1e-6).alias("af_max"),
        af_max.isNull().cast("double").alias("af_missing"),
        (F.col("best_rank") == 1).cast("double").alias("impact_high"),
        (F.col("best_rank") == 2).cast("double").alias("impact_moderate"),
        (F.col("best_rank") == 3).cast("double").alias("impact_low"),
        F.coalesce(F.col("lof").cast("double"), F.lit(0.0)).alias("lof"),
        F.coalesce(F.col("missense").cast("double"), F.lit(0.0)).alias("missense"),
        F.log1p(F.coalesce("n_transcripts", F.lit(0)).cast("double")).alias("n_transcripts"),
        F.col("best_rank").isNotNull().cast("double").alias("has_consequence"),
    ).fillna(0.0, subset=FEATURES)


def held_out(df: DataFrame) -> F.Column:
    """Keys kept out of training: start divisible by 5."""
    return F.col("start") % 5 == 0


def pathogenicity_scores(clinvar: DataFrame, dbnsfp: DataFrame, consequences: DataFrame) -> DataFrame:
    """Score in [0, 1] for every distinct dbNSFP key: the probability of the
    pathogenic class under a logistic regression fit on labelled keys that are
    not held out."""
    features = key_features(dbnsfp, consequences)
    labels = clinvar_labels(clinvar)
    train = features.join(labels, KEY).where(~held_out(features))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model_lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[assembler, scaler, model_lr]).fit(train)
    scored = model.transform(features)
    return scored.select(*KEY, F.get(vector_to_array("probability"), 1).alias("score"))


def held_out_auc(scores: DataFrame, clinvar: DataFrame) -> float:
    """Area under the ROC curve of ``scores`` on held-out labelled keys."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = scores.join(clinvar_labels(clinvar), KEY).where(held_out(scores))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(labelled))
