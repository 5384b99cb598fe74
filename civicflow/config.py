"""Configuration shared by the operators: field aliases, formats, vocabularies
and table schemas. Defaults reproduce the behaviour of the original batch job."""

from __future__ import annotations

from pyspark.sql import types as T

# Candidate JSON paths for each harmonised column, in priority order.
ID_ALIASES = ("event.id", "request_id", "_id", "ref", "id")
TYPE_ALIASES = ("event.payload.type", "type", "type_demande", "service", "category", "service_type")
COMMUNE_ALIASES = ("event.payload.commune", "city", "location.commune")
COMMUNE_FALLBACK = "localisation"
DISTRICT_ALIASES = ("event.payload.quartier", "district")
STATUS_ALIASES = ("status", "statut", "state")
DEFAULT_STATUS = "ouverte"

# A localisation value counts as a municipality only when it matches this pattern.
PLACE_NAME_PATTERN = "^[A-Za-zÀ-ÿ ]+$"

# Date aliases in priority order with their formats. "epoch" means seconds since
# 1970-01-01 UTC given as a number or numeric text; the other values are
# datetime patterns, each guarded by a regex so that the whole text must match.
DATE_ALIASES = (
    ("event.timestamp", "epoch"),
    ("created_at", "dd/MM/yyyy"),
    ("date_creation", "yyyy-MM-dd"),
    ("event_date", "yyyy/MM/dd"),
    ("created", "yyyy-MM-dd"),
    ("date_signalement", "yyyy-MM-dd"),
)

# Status vocabularies. The aggregate job and the hand-written reports use
# different lists; both are kept as named presets. Matching is exact.
JOB_OPEN = ("ouverte", "open", "ouvert", "pending", "en_cours")
JOB_CLOSED = ("fermée", "closed", "resolu", "terminé")
REPORT_OPEN = ("ouverte", "open", "pending")
REPORT_CLOSED = ("closed", "fermée", "resolu")

# Statuses that mean open or closed once folded, with underscores read as blanks.
STANDARD_OPEN = ("ouverte", "open", "ouvert", "pending", "en cours")
STANDARD_CLOSED = ("fermee", "closed", "resolu", "termine")

# The five standard service types.
SERVICE_TYPES = ("eclairage", "voirie", "assainissement", "dechets", "eau")

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("quartier", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("statut", T.StringType()),
    T.StructField("source_donnees", T.StringType()),
    T.StructField("date_ingestion", T.TimestampType()),
])

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

FACT_COLUMNS = (
    "id", "date_demande", "type_service", "commune", "quartier", "latitude", "longitude",
    "statut", "source_donnees", "date_ingestion", "annee", "mois", "jour_semaine",
)

# Declared warehouse text limits of the fact table, in code points.
FACT_LENGTH_LIMITS = (
    ("id", 255), ("type_service", 100), ("commune", 100), ("quartier", 100),
    ("statut", 50), ("source_donnees", 50), ("jour_semaine", 20),
)
FACT_NOT_NULL = ("id", "date_demande", "type_service")

# Published table names.
FACT_TABLE = "demandes_cleaned"
TYPE_COMMUNE_TABLE = "stats_type_localisation"
MONTH_TYPE_TABLE = "stats_temporelles"
