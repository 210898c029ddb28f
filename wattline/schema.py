"""The reading record and the lists of columns the jobs refer to.

One definition drives the Spark schema, the decoder, the encoders and the
reports, so adding a field is a change in one place.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 37 record fields in their declared order: the time label, then 36
# measures.  Measures marked "text" are carried as strings on the wire and in
# the table; all others are 32-bit integers (MW, or g/kWh for taux_co2).
RECORD_FIELDS: list[tuple[str, str]] = [
    ("date_heure", "text"),
    ("consommation", "int"),
    ("prevision_j1", "int"),
    ("prevision_j", "int"),
    ("fioul", "int"),
    ("charbon", "int"),
    ("gaz", "int"),
    ("nucleaire", "int"),
    ("eolien", "int"),
    ("eolien_terrestre", "text"),
    ("eolien_offshore", "text"),
    ("solaire", "int"),
    ("hydraulique", "int"),
    ("pompage", "int"),
    ("bioenergies", "int"),
    ("ech_physiques", "int"),
    ("taux_co2", "int"),
    ("ech_comm_angleterre", "int"),
    ("ech_comm_espagne", "int"),
    ("ech_comm_italie", "int"),
    ("ech_comm_suisse", "text"),
    ("ech_comm_allemagne_belgique", "text"),
    ("fioul_tac", "int"),
    ("fioul_cogen", "int"),
    ("fioul_autres", "int"),
    ("gaz_tac", "int"),
    ("gaz_cogen", "int"),
    ("gaz_ccg", "int"),
    ("gaz_autres", "int"),
    ("hydraulique_fil_eau_eclusee", "int"),
    ("hydraulique_lacs", "int"),
    ("hydraulique_step_turbinage", "int"),
    ("bioenergies_dechets", "int"),
    ("bioenergies_biomasse", "int"),
    ("bioenergies_biogaz", "int"),
    ("stockage_batterie", "text"),
    ("destockage_batterie", "text"),
]

FIELD_NAMES: list[str] = [name for name, _ in RECORD_FIELDS]
MEASURES: list[str] = FIELD_NAMES[1:]
INT_MEASURES: list[str] = [n for n, kind in RECORD_FIELDS[1:] if kind == "int"]
TEXT_MEASURES: list[str] = [n for n, kind in RECORD_FIELDS[1:] if kind == "text"]

# Columns of the history export that are not part of the record.
EXPORT_EXTRA = ["perimetre", "nature", "date", "heure"]
EXPORT_COLUMNS = EXPORT_EXTRA + FIELD_NAMES

# The eight production sources; pumping, batteries and exchanges are not sources.
SOURCES = ["fioul", "charbon", "gaz", "nucleaire", "eolien", "solaire", "hydraulique", "bioenergies"]
RENEWABLES = ["eolien", "solaire", "hydraulique", "bioenergies"]

# Detailed production types under their parent total.  Parents without
# details stand for themselves.
DETAIL_SOURCES: list[tuple[str, str]] = [
    ("nucleaire", "nucleaire"),
    ("charbon", "charbon"),
    ("solaire", "solaire"),
    ("eolien", "eolien_terrestre"),
    ("eolien", "eolien_offshore"),
    ("fioul", "fioul_tac"),
    ("fioul", "fioul_cogen"),
    ("fioul", "fioul_autres"),
    ("gaz", "gaz_tac"),
    ("gaz", "gaz_cogen"),
    ("gaz", "gaz_ccg"),
    ("gaz", "gaz_autres"),
    ("hydraulique", "hydraulique_fil_eau_eclusee"),
    ("hydraulique", "hydraulique_lacs"),
    ("hydraulique", "hydraulique_step_turbinage"),
    ("bioenergies", "bioenergies_dechets"),
    ("bioenergies", "bioenergies_biomasse"),
    ("bioenergies", "bioenergies_biogaz"),
]

# Totals that the detail columns are expected to add up to.
PARENT_DETAILS: dict[str, list[str]] = {
    "eolien": ["eolien_terrestre", "eolien_offshore"],
    "gaz": ["gaz_tac", "gaz_cogen", "gaz_ccg", "gaz_autres"],
    "fioul": ["fioul_tac", "fioul_cogen", "fioul_autres"],
    "hydraulique": ["hydraulique_fil_eau_eclusee", "hydraulique_lacs", "hydraulique_step_turbinage"],
    "bioenergies": ["bioenergies_dechets", "bioenergies_biomasse", "bioenergies_biogaz"],
}

# Commercial exchange columns by border name.
BORDERS: list[tuple[str, str]] = [
    ("angleterre", "ech_comm_angleterre"),
    ("espagne", "ech_comm_espagne"),
    ("italie", "ech_comm_italie"),
    ("suisse", "ech_comm_suisse"),
    ("allemagne_belgique", "ech_comm_allemagne_belgique"),
]

DEFAULT_ZONE = "Europe/Paris"
DEFAULT_STEP_MINUTES = 15
TEXT_LIMIT = 255
INDEX_NAME = "consumption"


def spark_type(kind: str):
    return StringType() if kind == "text" else IntegerType()


RECORD_SCHEMA = StructType([StructField(n, spark_type(k), True) for n, k in RECORD_FIELDS])

# Log position columns of a message.
LOG_POSITION = ["topic", "partition", "offset"]

# The state row: area, instant, record, and the arrival order of the winner.
SEQ_COLUMNS = ["seq_ts", "seq_partition", "seq_offset"]
STATE_COLUMNS = ["perimetre", "event_time"] + FIELD_NAMES + SEQ_COLUMNS
STATE_SCHEMA = StructType(
    [StructField("perimetre", StringType(), True), StructField("event_time", TimestampType(), True)]
    + list(RECORD_SCHEMA.fields)
    + [
        StructField("seq_ts", TimestampType(), True),
        StructField("seq_partition", IntegerType(), True),
        StructField("seq_offset", LongType(), True),
    ]
)

LOG_SCHEMA_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestamp_type INT, key BINARY, value BINARY"
)
