"""Data-quality checks and table contracts.

Each check is a single aggregate (or a few), never a driver-side loop over
rows. Checks that must stop a run raise ``DataCheckError`` from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import status as S
from civicflow.functions import text as TX
from civicflow.operators.stats import stats_by_month_type
from civicflow.session import read_if_written


class DataCheckError(RuntimeError):
    """Raised when a run must stop because a check failed."""


def check_source(docs: DataFrame) -> DataFrame:
    """One row: rows (stored documents, malformed ones included) and ok."""
    return docs.agg(F.count(F.lit(1)).alias("rows")).withColumn("ok", F.col("rows") > 0)


def require(check: DataFrame, what: str) -> dict:
    """Collects a one-row check and raises when ``ok`` is false."""
    row = check.first().asDict()
    if not row["ok"]:
        raise DataCheckError(f"{what} failed: {row}")
    return row


def check_output(spark: SparkSession, path: str) -> DataFrame:
    """One row for a Parquet folder: files (data files with rows), rows, ok.

    A missing folder gives 0, 0, false; a folder written from zero rows is not ok.
    """
    df = read_if_written(spark, path)
    if df is None:
        return spark.createDataFrame([(0, 0, False)], "files bigint, rows bigint, ok boolean")
    per_file = df.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return (per_file.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
            .withColumn("ok", F.col("rows") > 0))


def completeness(raw: DataFrame) -> DataFrame:
    """total, with_type, with_commune and with_date in one pass."""
    return raw.agg(F.count(F.lit(1)).alias("total"), F.count("type").alias("with_type"),
                   F.count("commune").alias("with_commune"), F.count("date").alias("with_date"))


def stage_counts(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Row counts along the chain: source, raw, no_date, no_type, cleaned.

    One aggregate over ``raw`` plus a scalar count of ``source``."""
    d, t = F.col("date"), F.col("type")
    src = source.select(F.count(F.lit(1))).scalar()
    counts = raw.agg(src.alias("source"), F.count(F.lit(1)).alias("raw"),
                     F.count_if(d.isNull()).alias("no_date"),
                     F.count_if(d.isNotNull() & t.isNull()).alias("no_type"),
                     F.count_if(d.isNotNull() & t.isNotNull()).alias("cleaned"))
    return counts.selectExpr(
        "stack(5, 'source', source, 'raw', raw, 'no_date', no_date, 'no_type', no_type, "
        "'cleaned', cleaned) as (stage, rows)")


def constraint_violations(fact: DataFrame) -> DataFrame:
    """Violations of the declared fact-table constraints, one row per rule.

    pk_id counts rows beyond the first per repeated id (a partial aggregate on
    id); the not-null and length rules are one pass; unique_stats_temporelles
    checks the monthly aggregate's key."""
    per_id = fact.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    pk = per_id.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0))
                    .cast("bigint").alias("v")).withColumn("rule", F.lit("pk_id"))
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in config.FACT_NOT_NULL]
    aggs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"len_{c}") for c, n in config.FACT_LENGTH_LIMITS]
    names = [f"not_null_{c}" for c in config.FACT_NOT_NULL] + [f"len_{c}" for c, _ in config.FACT_LENGTH_LIMITS]
    one_pass = fact.agg(*aggs).selectExpr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (rule, v)")
    monthly = stats_by_month_type(fact).groupBy("annee", "mois", "type_service").count()
    uniq = (monthly.agg(F.count_if(F.col("count") > 1).alias("v"))
            .withColumn("rule", F.lit("unique_stats_temporelles")))
    return (pk.select("rule", "v").unionByName(one_pass.select("rule", "v"))
            .unionByName(uniq.select("rule", "v"))
            .select("rule", F.col("v").cast("bigint").alias("violations")))


def status_vocabulary_audit(fact: DataFrame) -> DataFrame:
    """Every status with its count and its class under both vocabularies."""
    st = F.col("statut")
    return (fact.groupBy("statut").agg(F.count(F.lit(1)).alias("rows"))
            .select("statut", "rows", S.job_class(st).alias("job_class"),
                    S.report_class(st).alias("report_class")))


def commune_name_variants(fact: DataFrame) -> DataFrame:
    """Spellings of a commune that fold to the same name (NFKD, no marks, lower
    case, collapsed blanks). Folding runs on distinct values only, after the
    partial aggregate, so Python sees each spelling once."""
    per_value = fact.where(F.col("commune").isNotNull()).groupBy("commune").agg(
        F.count(F.lit(1)).alias("rows"))
    folded = per_value.withColumn("folded", TX.fold(F.col("commune")))
    variants = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
    return folded.join(variants, "folded").select("commune", "folded", "rows", "variants")


def reconcile_published(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Requests that one of two fact tables lacks or shows differently.

    Per id on either side: its rows in each, and state 'missing' (only expected),
    'unexpected' (only published), 'same' when both hold the same set of distinct rows
    (time, type, commune, quartier, statut), else 'different'. Nulls equal each other.
    Equal rows are counted before ids meet, so no join is needed and an id repeated
    many times is reduced where it is read.
    """
    values = ["id", "date_demande", "type_service", "commune", "quartier", "statut"]
    both = (expected.select(*values, F.lit(1).alias("e"), F.lit(0).alias("p"))
            .unionByName(published.select(*values, F.lit(0).alias("e"), F.lit(1).alias("p"))))
    distinct = both.groupBy(*values).agg(F.sum("e").alias("e"), F.sum("p").alias("p"))
    return (distinct.groupBy("id")
            .agg(F.sum("e").alias("expected_rows"), F.sum("p").alias("published_rows"),
                 F.every((F.col("e") > 0) & (F.col("p") > 0)).alias("same"))
            .select("id", "expected_rows", "published_rows",
                    F.when(F.col("published_rows") == 0, F.lit("missing"))
                    .when(F.col("expected_rows") == 0, F.lit("unexpected"))
                    .when(F.col("same"), F.lit("same")).otherwise(F.lit("different")).alias("state")))


def dedupe_fact_by_id(fact: DataFrame) -> DataFrame:
    """One row per id: latest date_ingestion, then latest date_demande, then the
    smallest by type_service, statut, commune, quartier, source_donnees,
    latitude, longitude (nulls first, text in code-point order).

    ``min_by`` over a struct ordering key is a partial aggregate, so an id
    repeated across many tasks is reduced before the shuffle and no group is
    ever sorted whole.
    """
    key = F.struct(_latest_first("date_ingestion"), _latest_first("date_demande"),
                   *[F.col(c) for c in ("type_service", "statut", "commune", "quartier",
                                        "source_donnees", "latitude", "longitude")])
    row = F.struct(*[F.col(c) for c in config.FACT_COLUMNS])
    return fact.groupBy("id").agg(F.min_by(row, key).alias("r")).select("r.*")


def _latest_first(c: str):
    """Ordering value that is smallest for the latest time; nulls sort last."""
    return F.coalesce(-F.unix_micros(F.col(c)), F.lit(2**63 - 1))
