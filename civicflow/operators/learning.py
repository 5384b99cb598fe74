"""Text terms and learned models over incoming documents, with Spark ML.

Models are fitted and applied by Spark ML pipelines: tokenising, hashing term
frequencies and the classifiers all run in the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import json as J
from civicflow.functions import text as TX
from civicflow.operators import harmonize as H
from civicflow.operators.ranking import top_n_per_group
from civicflow.operators.standardize import standardize_statuses


def comments(docs: DataFrame) -> DataFrame:
    """Rows with a non-empty text comment: seq, type (harmonised), comment."""
    c = J.get_variant(F.col("doc"), "comment")
    text = J.get(F.col("doc"), "comment")
    return (docs.select("seq", H.resolve_type(F.col("doc")).alias("type"),
                        F.when(F.schema_of_variant(c) == "STRING", text).alias("comment"))
            .where(F.col("comment").isNotNull()))


def comment_top_terms(docs: DataFrame, n: int = 10) -> DataFrame:
    """Top n comment terms per standard service type, by occurrences then term.

    Terms come from an Arrow-batched UDF (NFC, lower case, runs of letters,
    digits, apostrophes and hyphens); counting and ranking are Spark aggregates
    and a bucketed top-n, so no type's vocabulary is ranked by one task alone.
    """
    typed = comments(docs).where(F.col("type").isin(list(config.SERVICE_TYPES)))
    counted = (typed.select("type", F.explode(TX.terms(F.col("comment"))).alias("term"))
               .groupBy("type", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    top = top_n_per_group(counted, ["type"], [F.desc("occurrences"), F.asc("term")], n,
                          bucket_col="term", rank_col="rank")
    return top.select("type", F.col("rank").cast("int").alias("rank"), "term", "occurrences")


def predict_service_type(docs: DataFrame, features: int = 1 << 18) -> DataFrame:
    """Learns the service type from comments and predicts it for every commented
    document: seq, predicted_type (always a standard type).

    Training uses labelled rows (standard type, non-empty comment) with
    seq mod 5 != 0; rows with seq mod 5 == 0 are held out for evaluation.
    Features are hashed term counts weighted by IDF; the model is multinomial
    naive Bayes, a single pass of aggregates over the training rows. Every stage reads
    the terms again, so they are persisted. Without any
    labelled row there is nothing to learn, and every document gets the first type.
    """
    rows = comments(docs).where(F.col("comment") != "").select("seq", "type", TX.terms(F.col("comment")).alias("terms")).persist()
    labelled = rows.where(F.col("type").isin(list(config.SERVICE_TYPES)))
    train = labelled.where(F.pmod(F.col("seq"), F.lit(5)) != 0)
    if train.isEmpty():
        return rows.select("seq", F.lit(config.SERVICE_TYPES[0]).alias("predicted_type"))
    indexer = StringIndexer(inputCol="type", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    model = Pipeline(stages=[indexer, tf, idf, nb]).fit(train)
    labels = model.stages[0].labels
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return to_type.transform(model.transform(rows.select("seq", "terms"))).select("seq", "predicted_type")


def predict_resolution(docs: DataFrame) -> DataFrame:
    """Probability that each currently open request gets closed, from its type,
    commune, request month and channel.

    Requests are the stored keys with their latest merged state (doc_key,
    harmonised fields); closed keys are positives, other non-open keys
    negatives. Spellings of a status count as one, so the model does not take a
    request marked CLOSED for one that never closed. A logistic regression on one-hot features is fitted on keys that
    are no longer open and applied to the open ones.
    """
    status = H.resolve_status(F.col("doc"))
    base = docs.select(
        "doc_key", "seq", H.resolve_type(F.col("doc")).alias("type"),
        H.resolve_commune(F.col("doc")).alias("commune"),
        F.month(H.resolve_date(F.col("doc"))).alias("month"),
        J.get(F.col("doc"), "channel").alias("channel"), status.alias("statut"))
    latest = base.groupBy("doc_key").agg(
        *[F.max_by(c, "seq").alias(c) for c in ("statut",)],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
          for c in ("type", "commune", "month", "channel")])
    latest = standardize_statuses(latest)
    cats = ["type", "commune", "month", "channel"]
    filled = latest.select("doc_key", "statut", *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("?")).alias(c) for c in cats]).persist()
    is_open = F.col("statut").isin(list(config.JOB_OPEN))
    closed = F.col("statut").isin(list(config.JOB_CLOSED))
    train = filled.where(~is_open).withColumn("label", closed.cast("double"))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(filled.where(is_open))
    return scored.select("doc_key", "type", "commune", "month", "channel",
                         vector_to_array("probability")[1].alias("p_closed"))
