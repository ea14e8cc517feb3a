"""The shared model specification: the ten measures, the age bands, the feature order
and the declared schemas of every layer.

Training and scoring both read this module, so the feature order, the fill values and
the band edges cannot drift apart between the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Measure:
    measure_id: int
    description: str
    feature_name: str
    serving_alias: str
    silver_type: str
    unit: str
    default_value: float


# The ten model measures in feature order: observation description, feature column
# name, short serving name, silver type, unit and the healthy value used to fill gaps.
MEASURES: tuple[Measure, ...] = (
    Measure(0, "Body Mass Index", "body_mass_index", "body_mass_index", "double", "kg/m2", 22.0),
    Measure(1, "Body temperature", "body_temperature", "body_temperature", "double", "Cel", 36.6),
    Measure(2, "Heart rate", "heart_rate", "heart_rate", "integer", "/min", 80.0),
    Measure(3, "Systolic Blood Pressure", "systolic_blood_pressure", "systolic_blood_pressure", "integer", "mm[Hg]", 120.0),
    Measure(4, "Creatinine", "creatinine", "creatinine", "double", "mg/dL", 1.0),
    Measure(5, "Alanine aminotransferase [Enzymatic activity/volume] in Serum or Plasma",
            "alanine_aminotransferase_[enzymatic_activity/volume]_in_serum_or_plasma", "alt", "double", "U/L", 30.0),
    Measure(6, "Glucose", "glucose", "glucose", "double", "mg/dL", 90.0),
    Measure(7, "Hemoglobin [Mass/volume] in Blood", "hemoglobin_[mass/volume]_in_blood", "hemoglobin", "double", "g/dL", 14.0),
    Measure(8, "Leukocytes [#/volume] in Blood by Automated count",
            "leukocytes_[#/volume]_in_blood_by_automated_count", "leukocytes", "double", "10*3/uL", 7.0),
    Measure(9, "Oxygen saturation in Arterial blood", "oxygen_saturation_in_arterial_blood", "oxygen_saturation", "integer", "%", 98.0),
)

FEATURE_NAMES: tuple[str, ...] = tuple(m.feature_name for m in MEASURES)
DEFAULTS: dict[str, float] = {m.feature_name: m.default_value for m in MEASURES}

# Age bands: left-closed edges and their labels. Training bands stop at 120; scoring
# bands have an open top.
BAND_EDGES: tuple[int, ...] = (0, 18, 35, 50, 65, 80, 120)
BAND_LABELS: tuple[str, ...] = ("0-17", "18-34", "35-49", "50-64", "65-79", "80+")

# Indicator column names: the layer schemas use the label text, the tabular reports
# use SQL-friendly names.
LAYER_INDICATORS: tuple[str, ...] = tuple(f"age_group_{b}" for b in BAND_LABELS)
PLAIN_INDICATORS: tuple[str, ...] = (
    "age_group_0_17", "age_group_18_34", "age_group_35_49",
    "age_group_50_64", "age_group_65_79", "age_group_80_plus",
)

# Identifying and demographic patient columns removed before features are built.
IDENTIFYING_COLUMNS: tuple[str, ...] = (
    "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "LAST", "SUFFIX",
    "MAIDEN", "MARITAL", "RACE", "ETHNICITY", "BIRTHPLACE", "ADDRESS", "CITY", "STATE",
    "COUNTY", "ZIP", "LAT", "LON",
)

# Model input order: six age indicators, gender (1 = male), then the ten measures.
MODEL_INPUT_COLUMNS: tuple[str, ...] = LAYER_INDICATORS + ("gender",) + FEATURE_NAMES

_SPARK_TYPES = {"double": T.DoubleType(), "integer": T.IntegerType()}

WIRE_FIELDS: tuple[str, ...] = ("patient_id", "timestamp", "birthday", "gender") + FEATURE_NAMES

BRONZE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in WIRE_FIELDS])

TYPED_FIELDS = T.StructType(
    [
        T.StructField("patient_id", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("birthday", T.DateType(), True),
        T.StructField("gender", T.IntegerType(), True),
    ]
    + [T.StructField(m.feature_name, _SPARK_TYPES[m.silver_type], True) for m in MEASURES]
)

SILVER_SCHEMA = T.StructType(
    TYPED_FIELDS.fields
    + [
        T.StructField("age", T.IntegerType(), True),
        T.StructField("age_group", T.StringType(), True),
    ]
    + [T.StructField(c, T.IntegerType(), True) for c in LAYER_INDICATORS]
)

GOLD_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("prediction", T.IntegerType(), True)])

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("gender", T.IntegerType(), True),
    ]
    + [T.StructField(m.serving_alias, _SPARK_TYPES[m.silver_type], True) for m in MEASURES]
    + [T.StructField("prediction", T.IntegerType(), True)]
)

# A broker record as a streaming source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Declared schemas of the clinical exports; types are never inferred.
PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType(), True),
        T.StructField("BIRTHDATE", T.DateType(), True),
        T.StructField("DEATHDATE", T.DateType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in (
        "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "LAST", "SUFFIX", "MAIDEN",
        "MARITAL", "RACE", "ETHNICITY", "GENDER", "BIRTHPLACE", "ADDRESS", "CITY",
        "STATE", "COUNTY", "ZIP")]
    + [T.StructField(c, T.DoubleType(), True) for c in (
        "LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE")]
)

CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("START", T.DateType(), True),
        T.StructField("STOP", T.DateType(), True),
        T.StructField("PATIENT", T.StringType(), True),
        T.StructField("ENCOUNTER", T.StringType(), True),
        T.StructField("CODE", T.LongType(), True),
        T.StructField("DESCRIPTION", T.StringType(), True),
    ]
)

OBSERVATIONS_SCHEMA = T.StructType(
    [T.StructField("DATE", T.TimestampType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in (
        "PATIENT", "ENCOUNTER", "CATEGORY", "CODE", "DESCRIPTION", "VALUE", "UNITS", "TYPE")]
    + [T.StructField("obs_seq", T.LongType(), True)]
)

MEASURES_SCHEMA = T.StructType(
    [
        T.StructField("measure_id", T.IntegerType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("feature_name", T.StringType(), True),
        T.StructField("serving_alias", T.StringType(), True),
        T.StructField("silver_type", T.StringType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("default_value", T.DoubleType(), True),
        T.StructField("wire_low", T.DoubleType(), True),
        T.StructField("wire_high", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS_SCHEMA,
    "conditions": CONDITIONS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "measures": MEASURES_SCHEMA,
}
