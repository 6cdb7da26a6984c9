"""Declared table schemas, conforming raw extracts to them, and surrogate keys.

Parquet tables enforce neither identity columns, keys nor text lengths, so
the declarations here are enforced by Spark jobs instead: ``conform_table``
casts, :mod:`tablewright.operators.quality` reports violations and
``assign_sequence`` numbers new dimension members.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.clean import q
from tablewright.operators.quality import ColumnRule
from tablewright.session import shared_root

TEXT, DOUBLE, INT, BOOL = "text", "double", "int", "bool"


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    kind: str
    length: int | None = None
    not_null: bool = False
    identity: bool = False


@dataclass(frozen=True)
class DeclaredTable:
    name: str
    columns: tuple[DeclaredColumn, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> DeclaredColumn:
        return next(c for c in self.columns if c.name == name)

    def spark_schema(self) -> T.StructType:
        types = {TEXT: T.StringType(), DOUBLE: T.DoubleType(), INT: T.IntegerType(), BOOL: T.BooleanType()}
        return T.StructType([T.StructField(c.name, types[c.kind], True) for c in self.columns])

    def length_rules(self) -> list[ColumnRule]:
        return [ColumnRule(c.name, max_length=c.length) for c in self.columns if c.kind == TEXT and c.length]


def _t(name: str, length: int, **kw) -> DeclaredColumn:
    return DeclaredColumn(name, TEXT, length, **kw)


def _d(name: str) -> DeclaredColumn:
    return DeclaredColumn(name, DOUBLE)


def _i(name: str, **kw) -> DeclaredColumn:
    return DeclaredColumn(name, INT, **kw)


# The enrollment-trends fact table, columns in declared order.
ENROLLMENT_TRENDS = DeclaredTable(
    "TrendsCwWithPredictions",
    (
        _t("Contract_ID", 50), _t("County", 50), _t("EGHP", 50), _t("FIPS_State_County_Code", 50),
        _t("Month", 50), _t("Offers_Part_D", 50), _d("Other_Dual_Full_Medicaid_Benefit"),
        _t("Parent_Organization", 500), _t("Plan_ID", 50), _t("Plan_Name", 500), _t("Plan_Type", 50),
        _d("QDWI"), _d("QI"), _d("QMB_only"), _d("QMB_plus_Full_Medicaid_Benefits"), _d("SLMB_only"),
        _d("SLMB_plus_Full_Medicaid_Benefits"), _d("SNP_Eligibles"), _t("SNP_Plan", 50),
        _t("SSA_State_County_Code", 50), _t("Special_Needs_Plan_Type", 50), _t("State", 50), _i("Year"),
        _d("enrollments"), _t("Key_Cp_Id", 50), _t("ma_eligibles", 50), _d("Stability_Index"),
        _t("Prediction", 50), _t("Status", 500), _i("IsTerminated"), _i("IsOutofArea"), _i("IsStarEnr"),
    ),
)

CLIENT_ORG_DETAILS = DeclaredTable(
    "ClientOrgDetails",
    (_i("ClientID", not_null=True, identity=True), _t("ClientName", 50), DeclaredColumn("IsPredicted", BOOL)),
    primary_key=("ClientID",),
)

USER_DETAILS = DeclaredTable(
    "UserDetails",
    (_t("UserId", 100, not_null=True), _t("UserName", 50), _t("FirstName", 50), _t("LastName", 50), _i("ClientID")),
    primary_key=("UserId",),
    foreign_keys=(("ClientID", "ClientOrgDetails", "ClientID"),),
)


def _lookup(name: str, id_col: str, *cols: DeclaredColumn) -> DeclaredTable:
    return DeclaredTable(name, (_i(id_col, not_null=True, identity=True), *cols), primary_key=(id_col,))


LOOKUP_TABLES = {
    "state": _lookup("EnrollmentTrendsState", "StateID", _t("StateName", 50), _t("StateCode", 20)),
    "sales_region": _lookup("EnrollmentTrendsSalesRegion", "SalesRegionID", _t("SalesRegionName", 50, not_null=True)),
    "county": _lookup("EnrollmentTrendsCounty", "CountyID", _t("County", 50), _t("CountyCode", 10)),
    "ind_group_plans": _lookup("EnrollmentTrendsIndGroupPlans", "IndGroupPlansID", _t("IndGroupPlans", 50)),
    "mapdp": _lookup("EnrollmentTrendsMAPDP", "MAPDPID", _t("MAPDP", 50)),
    "organization": _lookup("EnrollmentTrendsOrganization", "OrganizationID", _t("OrganizationName", 100)),
    "plan_type": _lookup("EnrollmentTrendsPlanType", "PlanTypeID", _t("PlanType", 50)),
    "snp": _lookup("EnrollmentTrendsSNP", "SNPID", _t("SNP", 50)),
}

TERMINATED_PLANS = DeclaredTable(
    "EnrollmentTrendsTerminatedPlans", (_t("BidId", 30, not_null=True), _i("IsTerminated")), primary_key=("BidId",)
)

DECLARED_TABLES = {
    t.name: t
    for t in (ENROLLMENT_TRENDS, CLIENT_ORG_DETAILS, USER_DETAILS, TERMINATED_PLANS, *LOOKUP_TABLES.values())
}

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent; surrounding whitespace allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
# An integer: optional sign and digits, nothing else.
INTEGER_PATTERN = r"^([+-]?[0-9]+)\z"


def parse_double(text: Column) -> Column:
    """The number a text spells, else NULL ('*', '1,234', '' and 'NaN' give NULL)."""
    return F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")


def parse_int(text: Column) -> Column:
    """A 32-bit integer spelled as optional sign and digits, else NULL ('1.0', ' 1' and 'Y' give NULL)."""
    return F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast("int")


def _convert(c: DeclaredColumn, raw: Column) -> Column:
    if c.kind == DOUBLE:
        return parse_double(raw.cast("string"))
    if c.kind == INT:
        return parse_int(raw.cast("string"))
    if c.kind == BOOL:
        return raw.try_cast("boolean")
    return raw.cast("string")


def conformed_columns(df: DataFrame, table: DeclaredTable) -> list[Column]:
    """The declared columns as converted expressions over ``df``; absent ones are NULL."""
    present = set(df.columns)
    return [
        _convert(c, q(c.name) if c.name in present else F.lit(None).cast("string")).alias(c.name)
        for c in table.columns
    ]


def conform_table(df: DataFrame, table: DeclaredTable, keep: Sequence[str] = ()) -> DataFrame:
    """The declared columns in declared order, converted; absent columns are NULL.

    Other input columns are dropped unless listed in ``keep``.
    """
    return df.select(*conformed_columns(df, table), *[q(k) for k in keep])


def cast_failure_array(df: DataFrame, table: DeclaredTable) -> Column:
    """ARRAY<STRUCT<column, value>> of a row's numeric cells that did not convert.

    A cell fails when its raw value is not NULL but converts to NULL.
    """
    present = set(df.columns)
    checks = []
    for c in table.columns:
        if c.kind not in (DOUBLE, INT) or c.name not in present:
            continue
        raw = q(c.name).cast("string")
        checks.append(
            F.when(raw.isNotNull() & _convert(c, raw).isNull(),
                   F.struct(F.lit(c.name).alias("column"), raw.alias("value")))
        )
    if not checks:
        return F.array().cast("array<struct<column:string,value:string>>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def cast_failures(df: DataFrame, table: DeclaredTable, carry: Sequence[str]) -> DataFrame:
    """One row per (row, numeric column) whose non-NULL raw value did not convert.

    Columns: ``carry`` as stored, then ``column`` and ``value`` (the raw text).
    """
    return df.select(*[q(c) for c in carry], F.explode(cast_failure_array(df, table)).alias("__f")).select(
        *[q(c) for c in carry], "__f.column", "__f.value"
    )


def assign_sequence(df: DataFrame, order_by: Sequence[str], id_col: str, group_by: Sequence[str] = (),
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows 1.. (from ``start``) within each group in ascending ``order_by`` order.

    NULLs sort first. Rows are range-partitioned on (group, order) and
    numbered inside each partition; each partition's offset comes from a
    small table of per-partition counts. No group is gathered into a single
    task, however large. The numbered rows are checkpointed so that both
    passes see the same partitioning.
    """
    shared_root(df.sparkSession)
    keys = [q(c).asc_nulls_first() for c in (*group_by, *order_by)]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
    )
    local_w = Window.partitionBy("__pid", *[q(g) for g in group_by]).orderBy(*keys)
    numbered = parted.withColumn("__local", F.row_number().over(local_w)).checkpoint(eager=True)
    counts = numbered.groupBy("__pid", *[q(g) for g in group_by]).agg(F.count(F.lit(1)).alias("__n"))
    offset_w = Window.partitionBy(*[q(g) for g in group_by]).orderBy("__pid")
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(offset_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    joined = numbered.join(F.broadcast(offsets), ["__pid", *group_by], "inner")
    return joined.withColumn(
        id_col, (F.col("__offset") + F.col("__local") + F.lit(start - 1)).cast("int")
    ).drop("__pid", "__local", "__offset")


def check_constraints(rows: DataFrame, table: DeclaredTable, parents: Mapping[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Distinct rows with ``reasons``, the declared constraints that each breaks, in this order.

    ``null_key``: a part of the primary key is NULL. ``repeated_key``: another row
    has the same key; all of them are refused, as none is known to be right.
    ``null_value``: another column declared NOT NULL is NULL. ``too_long``: a text
    has more characters than declared. ``unknown_<noun>``: a reference that is not
    NULL has no row in its parent table; ``parents`` gives the noun and the loaded
    rows by the parent's declared name, so what points to a refused row is refused too.
    """
    rows = rows.dropDuplicates()
    keys = [q(k) for k in table.primary_key]
    null_key = F.greatest(*[k.isNull() for k in keys], F.lit(False))
    # Few keys repeat, so the rows meet a small table, whatever their number.
    repeated = rows.where(~null_key).groupBy(*[k.alias(f"__{name}") for k, name in zip(keys, table.primary_key)]).agg(
        F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    found = rows.join(repeated, [k == q(f"__{name}") for k, name in zip(keys, table.primary_key)], "left")
    rules = table.length_rules()
    missing = [q(c.name).isNull() for c in table.columns if c.not_null and c.name not in table.primary_key]
    too_long = [F.char_length(q(r.column)) > r.max_length for r in rules if r.max_length is not None]

    def any_of(tests: Sequence[Column]) -> Column:
        return F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests], F.lit(False), F.lit(False))

    reasons = [
        F.when(null_key, "null_key"), F.when(F.col("__rows").isNotNull(), "repeated_key"),
        F.when(any_of(missing), "null_value"), F.when(any_of(too_long), "too_long"),
    ]
    for number, (column, parent, parent_key) in enumerate(table.foreign_keys):
        noun, loaded = (parents or {})[parent]
        known = loaded.select(q(parent_key).alias(f"__known{number}")).distinct()
        found = found.join(known, q(column) == F.col(f"__known{number}"), "left")
        reasons.append(F.when(q(column).isNotNull() & F.col(f"__known{number}").isNull(), f"unknown_{noun}"))
    return found.select(*[q(c) for c in rows.columns], F.array_compact(F.array(*reasons)).alias("reasons"))


def conform_schema(df: DataFrame, table: str | DeclaredTable, keep: Sequence[str] = ()) -> DataFrame:
    """Order, convert and NULL-fill ``df`` to a declared table, given by name or declaration.

    Failed conversions become NULL; :func:`cast_failures` lists them.
    """
    decl = DECLARED_TABLES[table] if isinstance(table, str) else table
    return conform_table(df, decl, keep)


def assign_surrogate_keys(df: DataFrame, natural_key: Sequence[str], id_col: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Distinct natural keys with integer ids, keeping ids already assigned.

    New keys are numbered after the highest existing id in ascending key
    order (NULLs first), so reruns over the same data give the same ids.
    Returns ``id_col`` plus the key columns, existing members included.
    """
    keys = list(natural_key)
    members = df.select(*[q(k) for k in keys]).distinct()
    if existing is None:
        return assign_sequence(members, keys, id_col).select(id_col, *keys)
    known = existing.select(*[q(k) for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & members[f"`{k}`"].eqNullSafe(known[f"`{k}`"])
    new = members.join(known, cond, "left_anti")
    top = existing.agg(F.max(q(id_col)).alias("m")).first()["m"] or 0
    numbered = assign_sequence(new, keys, id_col, start=int(top) + 1)
    return existing.select(q(id_col), *[q(k) for k in keys]).unionByName(numbered.select(id_col, *keys))
