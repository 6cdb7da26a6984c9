"""Declared schemas of the raw input tables and readers that apply them.

Each reader takes the folder holding the tables and reads ``<name>.parquet``
with an explicit schema, so a drifted file fails loudly instead of silently
changing types, and column pruning still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MASK_COLUMNS = ("pbp_b19b_states_ehc_ssbci", "pbp_b19b_states_ehc_uf", "pbp_b19b_states_ehc_vbd")

PLAN_BENEFITS = _schema(
    ("bid_id", S),
    ("Year", I),
    ("pbp_vbid_group_id", I),
    *[(c, S) for c in MASK_COLUMNS],
)

PLAN_LANDSCAPE = _schema(("State", S), ("County", S), ("key_segment1", S), ("Year", I))

CONDITION_NAMES = _schema(("Index", I), ("CMS_data", S))

CONDITION_POSITIONS = _schema(("sheet", S), ("Index", I), ("pos_add_ben", S))

# The 17 reporting dimensions of the weekly delivery table, in extract order.
DELIVERY_DIMENSIONS = (
    "dma",
    "campaign_id",
    "buy",
    "bda_start_week",
    "bda_end_week",
    "client_code",
    "product_code",
    "fiscal_year",
    "quarter_month",
    "campaign_name",
    "media_channel",
    "media_subchannel",
    "campaign_objective",
    "campaign_target",
    "estimate_description",
    "estimate_number",
    "product_code_brand_name",
)

AD_DELIVERY = _schema(
    ("campaign_id", L),
    ("dma", S),
    ("buy", S),
    ("bda_start_week", T.DateType()),
    ("bda_end_week", T.DateType()),
    ("client_code", S),
    ("product_code", S),
    ("fiscal_year", S),
    ("quarter_month", S),
    ("campaign_name", S),
    ("media_channel", S),
    ("media_subchannel", S),
    ("campaign_objective", S),
    ("campaign_target", S),
    ("estimate_description", S),
    ("estimate_number", S),
    ("product_code_brand_name", S),
    ("brand", S),
    ("impressions", L),
    ("loaded_at", T.TimestampType()),
)

BRAND_MAP = _schema(("donovon_code", S), ("new_bda_brand_names", S))

HIERARCHY_COLUMNS = ("Event_Key", "Event_Name", "Hispanic", "Campaign", "Chapter", "Brand_chapter", "MT_brand")

CAMPAIGN_HIERARCHY = _schema(
    ("campaign_id", L),
    *[(c, S) for c in HIERARCHY_COLUMNS],
    ("buy", S),
    ("product_code_brand_name", S),
)

# Raw enrollment extracts arrive as text in their own column order.
ENROLLMENT_RAW_COLUMNS = (
    "Contract_ID", "ma_eligibles", "Year", "Load_Batch", "Other_Dual_Full_Medicaid_Benefit",
    "SSA_State_County_Code", "FIPS_State_County_Code", "SNP_Plan", "Month", "County",
    "IsStarEnr", "State", "Plan_Name", "Prediction", "Status", "Offers_Part_D", "Plan_ID",
    "SLMB_plus_Full_Medicaid_Benefits", "Stability_Index", "IsTerminated", "IsOutofArea", "EGHP",
    "Parent_Organization", "Plan_Type", "enrollments", "SLMB_only", "Key_Cp_Id", "SNP_Eligibles",
    "QDWI", "QMB_only", "QMB_plus_Full_Medicaid_Benefits", "QI", "Special_Needs_Plan_Type",
)
ENROLLMENT_TRENDS = _schema(*[(c, S) for c in ENROLLMENT_RAW_COLUMNS])

CLIENT_ORG_DETAILS = _schema(("ClientID", I), ("ClientName", S), ("IsPredicted", T.BooleanType()))

USER_DETAILS = _schema(("UserId", S), ("UserName", S), ("FirstName", S), ("LastName", S), ("ClientID", I))

SOURCE_FILES = _schema(("path", S), ("content", S))

SCHEMAS: dict[str, T.StructType] = {
    "plan_benefits": PLAN_BENEFITS,
    "plan_landscape": PLAN_LANDSCAPE,
    "condition_names": CONDITION_NAMES,
    "condition_positions": CONDITION_POSITIONS,
    "ad_delivery": AD_DELIVERY,
    "brand_map": BRAND_MAP,
    "campaign_hierarchy": CAMPAIGN_HIERARCHY,
    "enrollment_trends": ENROLLMENT_TRENDS,
    "client_org_details": CLIENT_ORG_DETAILS,
    "user_details": USER_DETAILS,
    "source_files": SOURCE_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """Raised when a stored table lacks a declared column."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A declared column that the files do not have, because it was renamed or its
    name is padded, is an error: Parquet would read it as all NULL.
    """
    path = table_path(tables_dir, name)
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in SCHEMAS[name].fieldNames() if c.lower() not in stored]
    if missing:
        raise MissingColumns(f"{path} lacks {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County prevalence: ``State``, ``County`` and one DOUBLE per condition.

    The condition columns are whatever the source carries (one per
    condition, named by it); the key columns are fixed as text and every
    other column is typed DOUBLE.
    """
    raw = spark.read.parquet(table_path(tables_dir, "county_prevalence"))
    conditions = [c for c in raw.columns if c not in ("State", "County")]
    return raw.select(
        F.col("State").cast(S).alias("State"),
        F.col("County").cast(S).alias("County"),
        *[F.col(f"`{c}`").cast(D).alias(c) for c in conditions],
    )
