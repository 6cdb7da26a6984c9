"""Reference SQL (DuckDB dialect) for the enrollment-schema jobs."""

from __future__ import annotations

from tablewright.operators.schema import DOUBLE, ENROLLMENT_TRENDS, INT, TEXT

_DEC = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_INT = r"^([+-]?[0-9]+)$"


def _conv(name: str, kind: str) -> str:
    if kind == DOUBLE:
        return f"TRY_CAST(NULLIF(regexp_extract({name}, '{_DEC}', 1), '') AS DOUBLE)"
    if kind == INT:
        return f"TRY_CAST(NULLIF(regexp_extract({name}, '{_INT}', 1), '') AS INTEGER)"
    return name


ENROLLMENT_CONFORM_SQL = "SELECT " + ", ".join(
    f"{_conv(c.name, c.kind)} AS {c.name}" for c in ENROLLMENT_TRENDS.columns
) + " FROM enrollment_trends"

ENROLLMENT_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT Key_Cp_Id, Month, County, '{c.name}' AS \"column\", {c.name} AS value FROM enrollment_trends "
    f"WHERE {c.name} IS NOT NULL AND {_conv(c.name, c.kind)} IS NULL"
    for c in ENROLLMENT_TRENDS.columns if c.kind in (DOUBLE, INT)
)

ENROLLMENT_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT Key_Cp_Id, Month, '{c.name}' AS \"column\", CAST(length({c.name}) AS INTEGER) AS length "
    f"FROM enrollment_trends WHERE length({c.name}) > {c.length}"
    for c in ENROLLMENT_TRENDS.columns if c.kind == TEXT
)

_DIMS = {
    "state": ("State", None), "county": ("County", "FIPS_State_County_Code"),
    "organization": ("Parent_Organization", None), "plan_type": ("Plan_Type", None),
    "snp": ("Special_Needs_Plan_Type", None), "mapdp": ("Offers_Part_D", None), "ind_group_plans": ("EGHP", None),
}
_MEMBERS = " UNION ".join(
    f"SELECT '{d}' AS dimension, {n} AS member, {c or 'CAST(NULL AS VARCHAR)'} AS code "
    f"FROM enrollment_trends WHERE {n} IS NOT NULL"
    for d, (n, c) in _DIMS.items()
)
ENROLLMENT_DIMENSIONS_SQL = f"""
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY member COLLATE "C", code COLLATE "C" NULLS FIRST)
       AS INTEGER) AS id, member, code
FROM ({_MEMBERS})
"""

ORGANIZATION_SURROGATE_KEYS_SQL = f"""
WITH c AS (SELECT {_conv('Year', INT)} AS y, Parent_Organization AS n FROM enrollment_trends WHERE Parent_Organization IS NOT NULL),
old AS (SELECT DISTINCT n FROM c WHERE y < 2025),
new AS (SELECT DISTINCT n FROM c WHERE (y = 2025 OR y IS NULL) AND n NOT IN (SELECT n FROM old))
SELECT CAST(row_number() OVER (ORDER BY n COLLATE "C") AS INTEGER) AS OrganizationID, n AS OrganizationName, false AS is_new FROM old
UNION ALL
SELECT CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY n COLLATE "C") AS INTEGER), n, true FROM new
"""

ENROLLMENT_KEYED_FACT_SQL = f"""
WITH f AS ({ENROLLMENT_CONFORM_SQL}), d AS ({ENROLLMENT_DIMENSIONS_SQL})
SELECT f.Contract_ID, f.Plan_ID, f.Month, f.Year, s.id AS StateID, c.id AS CountyID, o.id AS OrganizationID,
       p.id AS PlanTypeID, f.enrollments, f.Prediction
FROM f
LEFT JOIN d s ON s.dimension = 'state' AND s.member = f.State
LEFT JOIN d c ON c.dimension = 'county' AND c.member = f.County AND c.code IS NOT DISTINCT FROM f.FIPS_State_County_Code
LEFT JOIN d o ON o.dimension = 'organization' AND o.member = f.Parent_Organization
LEFT JOIN d p ON p.dimension = 'plan_type' AND p.member = f.Plan_Type
"""

USER_PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY UserId) AS occurrences FROM user_details
QUALIFY UserId IS NULL OR count(*) OVER (PARTITION BY UserId) > 1
"""

USER_CLIENT_ORPHANS_SQL = """
SELECT UserId, ClientID FROM user_details u
WHERE ClientID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_org_details c WHERE c.ClientID = u.ClientID)
"""

_LEN = [("user_details", "UserId", 100), ("user_details", "UserName", 50), ("user_details", "FirstName", 50),
        ("user_details", "LastName", 50), ("client_org_details", "ClientName", 50)] + [
    ("enrollment_trends", c.name, c.length) for c in ENROLLMENT_TRENDS.columns if c.kind == TEXT]
ENROLLMENT_CONSTRAINT_REPORT_SQL = f"""
WITH v AS (
  SELECT 'user_details' AS table_name, 'UserId' AS column_name, 'primary_key' AS rule, UserId AS value
  FROM user_details QUALIFY UserId IS NULL OR count(*) OVER (PARTITION BY UserId) > 1
  UNION ALL
  SELECT 'client_org_details', 'ClientID', 'primary_key', CAST(ClientID AS VARCHAR)
  FROM client_org_details QUALIFY ClientID IS NULL OR count(*) OVER (PARTITION BY ClientID) > 1
  UNION ALL
  SELECT 'user_details', 'ClientID', 'foreign_key', CAST(ClientID AS VARCHAR) FROM ({USER_CLIENT_ORPHANS_SQL})
  UNION ALL
  {" UNION ALL ".join(f"SELECT '{t}', '{c}', 'length', {c} FROM {t} WHERE length({c}) > {n}" for t, c, n in _LEN)}
)
SELECT table_name, column_name, rule, value, count(*) AS rows FROM v GROUP BY ALL
"""

ORACLES = {
    "enrollment_conform": ENROLLMENT_CONFORM_SQL,
    "enrollment_cast_failures": ENROLLMENT_CAST_FAILURES_SQL,
    "enrollment_length_violations": ENROLLMENT_LENGTH_VIOLATIONS_SQL,
    "enrollment_dimensions": ENROLLMENT_DIMENSIONS_SQL,
    "organization_surrogate_keys": ORGANIZATION_SURROGATE_KEYS_SQL,
    "enrollment_keyed_fact": ENROLLMENT_KEYED_FACT_SQL,
    "user_primary_key_violations": USER_PRIMARY_KEY_VIOLATIONS_SQL,
    "user_client_orphans": USER_CLIENT_ORPHANS_SQL,
    "enrollment_constraint_report": ENROLLMENT_CONSTRAINT_REPORT_SQL,
    "enrollment_batch_load": ENROLLMENT_CONFORM_SQL.replace(" FROM enrollment_trends", ", Load_Batch FROM enrollment_trends"),
}

ENROLLMENT_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT Key_Cp_Id, County, Month, sum(enrollments) AS enrollments FROM ({ENROLLMENT_CONFORM_SQL}) GROUP BY ALL
)
SELECT Key_Cp_Id, County, Month, enrollments,
       lag(Month) OVER (PARTITION BY Key_Cp_Id, County, Month IS NULL ORDER BY Month) AS previous_month,
       lag(enrollments) OVER (PARTITION BY Key_Cp_Id, County, Month IS NULL ORDER BY Month) AS previous_enrollments,
       enrollments - lag(enrollments) OVER (PARTITION BY Key_Cp_Id, County, Month IS NULL ORDER BY Month) AS change
FROM m
"""
ORACLES["enrollment_month_over_month"] = ENROLLMENT_MONTH_OVER_MONTH_SQL
