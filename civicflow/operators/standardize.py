"""One spelling per value: service types, municipalities, statuses and coordinates
of the fact table, so that reports do not split a value over its variants.

Names are folded once per distinct spelling. What comes back to the rows is a table
of the spellings that change, whose measured size lets Spark choose the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import text as TX


def spellings(fact: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column: ``spelling``, its ``rows`` and ``folded`` form."""
    counted = (fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return counted.withColumn("folded", TX.fold(F.col("spelling")))


def most_frequent_spelling(names: DataFrame) -> DataFrame:
    """``folded`` and the ``standard`` spelling with the most rows; of equally frequent
    ones the smallest in code-point order."""
    return names.groupBy("folded").agg(
        F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("standard"))


def replace_spellings(fact: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """The rows with every ``spelling`` in ``names`` replaced by its ``standard`` one;
    nulls and other values stay."""
    changed = names.where(F.col("standard") != F.col("spelling")).select(F.col("spelling").alias("_from"), "standard")
    return (fact.join(changed, fact[column] == changed["_from"], "left")
            .withColumn(column, F.coalesce("standard", column)).drop("_from", "standard"))


def _status(folded: Column) -> Column:
    name = F.translate(folded, "_", " ")
    return (F.when(name.isin(*config.STANDARD_OPEN), F.lit("ouverte"))
            .when(name.isin(*config.STANDARD_CLOSED), F.lit("fermée")))


def standardize_statuses(rows: DataFrame, column: str = "statut") -> DataFrame:
    """The rows with 'ouverte' or 'fermée' for every status that is a variant of either."""
    return replace_spellings(rows, column, spellings(rows, column).withColumn("standard", _status(F.col("folded"))))


def standardize_requests(fact: DataFrame) -> DataFrame:
    """The same rows with one spelling per value.

    A type becomes its folded form when that is a standard type, a municipality its
    most frequent spelling, a status 'ouverte' or 'fermée' when it is a variant of
    either. Coordinates are kept only as a pair in range that is not (0, 0). Doing it
    again changes nothing.
    """
    types, communes = spellings(fact, "type_service"), spellings(fact, "commune")
    out = replace_spellings(fact, "type_service", types.where(F.col("folded").isin(*config.SERVICE_TYPES))
                            .withColumn("standard", F.col("folded")))
    out = replace_spellings(out, "commune", communes.join(most_frequent_spelling(communes), "folded"))
    out = standardize_statuses(out)
    lat, lon = F.col("latitude"), F.col("longitude")
    located = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return out.withColumns({"latitude": F.when(located, lat), "longitude": F.when(located, lon)}).select(*fact.columns)
