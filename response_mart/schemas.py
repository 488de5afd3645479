"""Column lists and schemas of the dispatch records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 source fields of a dispatch record, in source order, with their typed form.
SOURCE_FIELDS = [
    ("starfire_incident_id", "string"),
    ("incident_datetime", "timestamp"),
    ("alarm_box_borough", "string"),
    ("alarm_box_number", "int"),
    ("alarm_box_location", "string"),
    ("incident_borough", "string"),
    ("zipcode", "string"),
    ("policeprecinct", "int"),
    ("citycouncildistrict", "int"),
    ("communitydistrict", "int"),
    ("communityschooldistrict", "int"),
    ("congressionaldistrict", "int"),
    ("alarm_source_description_tx", "string"),
    ("alarm_level_index_description", "string"),
    ("highest_alarm_level", "string"),
    ("incident_classification", "string"),
    ("incident_classification_group", "string"),
    ("dispatch_response_seconds_qy", "int"),
    ("first_assignment_datetime", "timestamp"),
    ("first_activation_datetime", "timestamp"),
    ("first_on_scene_datetime", "timestamp"),
    ("incident_close_datetime", "timestamp"),
    ("valid_dispatch_rspns_time_indc", "string"),
    ("valid_incident_rspns_time_indc", "string"),
    ("incident_response_seconds_qy", "int"),
    ("incident_travel_tm_seconds_qy", "int"),
    ("engines_assigned_quantity", "int"),
    ("ladders_assigned_quantity", "int"),
    ("other_units_assigned_quantity", "int"),
]

SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]
TIME_COLUMNS = [name for name, kind in SOURCE_FIELDS if kind == "timestamp"]
INT_COLUMNS = [name for name, kind in SOURCE_FIELDS if kind == "int"]

# The tenth field arrives misspelled in the source files and is renamed on curation.
MISSPELLED_COLUMNS = {"communitydistrictt": "communitydistrict"}

# Lineage label the curated rows carry in source_from.
SOURCE_FROM = "gcp_cloud_storage"

INCIDENT_ID = "starfire_incident_id"
BATCH_DATE = "landed_on"

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(),
                "timestamp": T.TimestampType()}


def raw_text_schema() -> T.StructType:
    """The 29 fields as positional text, with the source's own spelling of field ten."""
    names = [("communitydistrictt" if n == "communitydistrict" else n) for n in SOURCE_COLUMNS]
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def curated_schema() -> T.StructType:
    """The curated table: 29 typed fields, then ingest_on and source_from."""
    fields = [T.StructField(n, _SPARK_TYPES[k], True) for n, k in SOURCE_FIELDS]
    fields += [T.StructField("ingest_on", T.DateType(), True),
               T.StructField("source_from", T.StringType(), True)]
    return T.StructType(fields)


CURATED_COLUMNS = SOURCE_COLUMNS + ["ingest_on", "source_from"]
