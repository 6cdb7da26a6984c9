"""Enrollment-schema jobs: conform raw extracts, build keyed dimensions, report
constraint violations, load batch by batch, and predict the trend label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.clean import q
from tablewright.operators.quality import check_column_constraints, check_foreign_key, check_primary_key
from tablewright.operators.relational import broadcast_if_small
from tablewright.operators.schema import (
    CLIENT_ORG_DETAILS,
    ENROLLMENT_TRENDS,
    USER_DETAILS,
    DeclaredTable,
    assign_sequence,
    cast_failure_array,
    cast_failures,
    check_constraints,
    conform_table,
    conformed_columns,
)
from tablewright.session import fresh_folder, list_folders
from tablewright.sources.tables import read_table

# Dimensions built from the fact's own values: name column and code column.
DIMENSION_SOURCES = {
    "state": ("State", None),
    "county": ("County", "FIPS_State_County_Code"),
    "organization": ("Parent_Organization", None),
    "plan_type": ("Plan_Type", None),
    "snp": ("Special_Needs_Plan_Type", None),
    "mapdp": ("Offers_Part_D", None),
    "ind_group_plans": ("EGHP", None),
}

# Dimension lookups are small (states, counties, organizations); they are
# broadcast into the fact join after a size check.
MAX_BROADCAST_MEMBERS = 5_000_000


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrollment_trends")


def conform_enrollment(raw: DataFrame, keep_batch: bool = False) -> DataFrame:
    """Raw enrollment rows in the declared fact layout."""
    return conform_table(raw, ENROLLMENT_TRENDS, keep=["Load_Batch"] if keep_batch else [])


def enrollment_conform(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed enrollment table with its quarantine of failed cells; return the table."""
    raw = _raw(spark, tables_dir)
    base = out_dir or fresh_folder(spark, "enrollment_conform")
    conform_enrollment(raw).write.mode("errorifexists").parquet(f"{base}/table")
    enrollment_failures(raw).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.schema(ENROLLMENT_TRENDS.spark_schema()).parquet(f"{base}/table")


def enrollment_failures(raw: DataFrame) -> DataFrame:
    return cast_failures(raw, ENROLLMENT_TRENDS, carry=["Key_Cp_Id", "Month", "County"])


def enrollment_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw numeric value that did not convert to its declared type."""
    return enrollment_failures(_raw(spark, tables_dir))


def enrollment_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment rows whose text values exceed the declared lengths."""
    v = check_column_constraints(_raw(spark, tables_dir), ENROLLMENT_TRENDS.length_rules(), carry=["Key_Cp_Id", "Month"])
    return v.select("Key_Cp_Id", "Month", "column", "length")


def dimension_members(conformed: DataFrame) -> DataFrame:
    """Distinct (dimension, member, code) of every dimension, from one pass over the facts; NULL names excluded."""
    members = [
        F.when(q(name).isNotNull(), F.struct(F.lit(dim).alias("dimension"), q(name).alias("member"),
                                             (q(code) if code else F.lit(None).cast("string")).alias("code")))
        for dim, (name, code) in DIMENSION_SOURCES.items()
    ]
    return conformed.select(F.explode(F.array_compact(F.array(*members))).alias("m")).select("m.*").distinct()


def build_dimensions(conformed: DataFrame) -> DataFrame:
    """Surrogate ids 1..n per dimension in code-point order of (member, code NULL first)."""
    numbered = assign_sequence(dimension_members(conformed), ["member", "code"], "id", group_by=["dimension"])
    return numbered.select("dimension", "id", "member", "code")


def enrollment_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lookup tables with surrogate ids for every enrollment dimension.

    One folder per dimension is written (partitioned by dimension); the
    combined table is returned as read back.
    """
    dims = build_dimensions(conform_enrollment(_raw(spark, tables_dir)))
    path = out_dir or fresh_folder(spark, "enrollment_dimensions")
    dims.write.mode("errorifexists").partitionBy("dimension").parquet(path)
    return spark.read.schema("id int, member string, code string, dimension string").parquet(path).select(
        "dimension", "id", "member", "code"
    )


def extend_keys(existing: DataFrame, candidates: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Keep existing ids and number new names after the highest one, in code-point order.

    ``existing`` holds (id, name); ``candidates`` holds names. Returns
    (id, name, is_new). Rerunning with the result as ``existing`` adds nothing.
    """
    names = candidates.select(q(name_col).alias("__name")).where(F.col("__name").isNotNull()).distinct()
    new = names.join(existing.select(q(name_col).alias("__name")), "__name", "left_anti")
    top = existing.agg(F.max(q(id_col)).alias("m")).collect()[0]["m"] or 0
    numbered = assign_sequence(new, ["__name"], id_col, start=int(top) + 1)
    return existing.select(q(id_col), q(name_col), F.lit(False).alias("is_new")).unionByName(
        numbered.select(q(id_col), F.col("__name").alias(name_col), F.lit(True).alias("is_new"))
    )


def organization_surrogate_keys(spark: SparkSession, tables_dir: str, newest_year: int = 2025) -> DataFrame:
    """Extend the organization lookup with the newest year's organizations."""
    conformed = conform_enrollment(_raw(spark, tables_dir)).where(F.col("Parent_Organization").isNotNull())
    past = conformed.where(F.col("Year") < newest_year).select(F.col("Parent_Organization").alias("OrganizationName"))
    existing = assign_sequence(past.distinct(), ["OrganizationName"], "OrganizationID").select(
        "OrganizationID", "OrganizationName"
    )
    latest = conformed.where((F.col("Year") == newest_year) | F.col("Year").isNull()).select(
        F.col("Parent_Organization").alias("OrganizationName")
    )
    return extend_keys(existing, latest, "OrganizationID", "OrganizationName")


def keyed_fact(conformed: DataFrame, dims: DataFrame) -> DataFrame:
    """Enrollment facts with state, county, organization and plan type as surrogate ids."""
    dims = broadcast_if_small(dims, MAX_BROADCAST_MEMBERS)
    out = conformed
    for dim, id_name in (("state", "StateID"), ("county", "CountyID"), ("organization", "OrganizationID"),
                         ("plan_type", "PlanTypeID")):
        name_col, code_col = DIMENSION_SOURCES[dim]
        d = dims.where(F.col("dimension") == dim).select(
            F.col("id").alias(id_name), F.col("member").alias(f"__m_{dim}"), F.col("code").alias(f"__c_{dim}")
        )
        cond = q(name_col) == F.col(f"__m_{dim}")
        if code_col:
            cond = cond & q(code_col).eqNullSafe(F.col(f"__c_{dim}"))
        out = out.join(d, cond, "left").drop(f"__m_{dim}", f"__c_{dim}")
    return out.select("Contract_ID", "Plan_ID", "Month", "Year", "StateID", "CountyID", "OrganizationID",
                      "PlanTypeID", "enrollments", "Prediction")


def enrollment_keyed_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment facts with dimension names replaced by surrogate ids."""
    conformed = conform_enrollment(_raw(spark, tables_dir))
    return keyed_fact(conformed, build_dimensions(conformed))


def user_primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows whose id is NULL or repeated, with the number sharing it."""
    return check_primary_key(read_table(spark, tables_dir, "user_details"), ["UserId"])


def user_client_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose client id matches no client."""
    users = read_table(spark, tables_dir, "user_details")
    clients = read_table(spark, tables_dir, "client_org_details")
    return check_foreign_key(users, clients, "ClientID", "ClientID").select("UserId", "ClientID")


def _length_rules(table, names=None):
    return [r for r in table.length_rules() if names is None or r.column in names]


def enrollment_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, reference and length violations across the enrollment schema tables.

    One row per (table, column, rule, offending value) with the rows having it.
    """
    users = read_table(spark, tables_dir, "user_details")
    clients = read_table(spark, tables_dir, "client_org_details")
    trends = _raw(spark, tables_dir)

    def tagged(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(rule).alias("rule"), q(column).cast("string").alias("value"))

    parts = [
        tagged(check_primary_key(users, [USER_DETAILS.primary_key[0]]), "user_details", "UserId", "primary_key"),
        tagged(check_primary_key(clients, [CLIENT_ORG_DETAILS.primary_key[0]]), "client_org_details", "ClientID",
               "primary_key"),
        tagged(check_foreign_key(users, clients, "ClientID", "ClientID"), "user_details", "ClientID", "foreign_key"),
    ]
    for table, df, rules in (
        ("user_details", users, _length_rules(USER_DETAILS)),
        ("client_org_details", clients, _length_rules(CLIENT_ORG_DETAILS)),
        ("enrollment_trends", trends, _length_rules(ENROLLMENT_TRENDS)),
    ):
        v = check_column_constraints(df, rules)
        parts.append(v.select(F.lit(table).alias("table_name"), F.col("column").alias("column_name"),
                              F.col("rule"), F.col("value")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "rule", "value").agg(F.count(F.lit(1)).alias("rows"))



# ----- trend prediction -------------------------------------------------------

TREND_FEATURES = ("Stability_Index", "star_enrolled", "penetration")


def trend_features(conformed: DataFrame) -> DataFrame:
    """Model inputs per row: stability index, star-rating enrollment flag and
    penetration (enrollments over Medicare Advantage eligibles), plus plan type."""
    eligibles = F.regexp_replace(q("ma_eligibles"), ",", "").try_cast("double")
    return conformed.withColumns({
        "star_enrolled": q("IsStarEnr").cast("double"),
        "penetration": F.when(eligibles > 0, q("enrollments") / eligibles),
    })


def fit_trend_model(train: DataFrame, seed: int = 7, trees: int = 60, depth: int = 8):
    """A random forest over the trend features, with median imputation of gaps."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler

    imputed = [f"{c}_filled" for c in TREND_FEATURES]
    stages = [
        Imputer(inputCols=list(TREND_FEATURES), outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="Plan_Type", outputCol="plan_type_index", handleInvalid="keep"),
        StringIndexer(inputCol="Prediction", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*imputed, "plan_type_index"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, predictionCol="label_index",
                               rawPredictionCol="label_raw", probabilityCol="label_probability"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_trends(conformed: DataFrame, newest_year: int = 2025, seed: int = 7) -> DataFrame:
    """Train on labelled rows up to the year before ``newest_year``; score that year.

    The newest year's labels never reach the training set. Returns
    ``Key_Cp_Id, County, Month, predicted`` plus the held-out ``Prediction``.
    """
    from pyspark.ml.feature import IndexToString, StringIndexerModel

    labelled = trend_features(conformed).where(q("Prediction").isNotNull())
    train = labelled.where(q("Year") <= newest_year - 1)
    score = labelled.where(q("Year") == newest_year)
    model = fit_trend_model(train, seed=seed)
    # The labels seen in training, in the order of their indexes.
    known = next(s.labels for s in model.stages if isinstance(s, StringIndexerModel) and s.getOutputCol() == "label")
    named = IndexToString(inputCol="label_index", outputCol="predicted", labels=known)
    return named.transform(model.transform(score)).select("Key_Cp_Id", "County", "Month", "predicted", "Prediction")


def trend_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of scored rows whose predicted label equals the held-out label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg((F.col("predicted") == F.col("Prediction")).cast("double")).alias("accuracy"),
    )


def predict_enrollment_trend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the newest year's trend label; write predictions and the held-out accuracy."""
    preds = predict_trends(conform_enrollment(_raw(spark, tables_dir)))
    base = out_dir or fresh_folder(spark, "predict_enrollment_trend")
    preds.write.mode("errorifexists").parquet(f"{base}/predictions")
    stored = spark.read.parquet(f"{base}/predictions")
    trend_accuracy(stored).write.mode("errorifexists").json(f"{base}/accuracy")
    return stored.select("Key_Cp_Id", "County", "Month", "predicted")


# ----- batch loading ----------------------------------------------------------

def _batch_token(label: str | None) -> str:
    return "null" if label is None else "b-" + label.encode("utf-8").hex()


def loaded_batches(spark: SparkSession, table_root: str) -> list[str]:
    """Tokens of the batches whose data commit completed."""
    from tablewright.sources.publish import completed_copy

    tokens = list_folders(spark, f"{table_root}/batches")
    return [t for t in tokens if completed_copy(spark, f"{table_root}/batches", t)]


QUARANTINE_COLUMN = "failed_cells"


def load_enrollment_batches(raw: DataFrame, table_root: str, stop_after: int | None = None) -> list[str]:
    """Append each not-yet-loaded batch to the typed table, in ascending batch order.

    A batch is one distinct ``Load_Batch`` value (NULL forms one batch). Its
    rows are converted and written, together with each row's quarantined
    cells, into a fresh attempt folder in one job; Spark's commit marker on
    that folder records the batch as loaded. A restart skips recorded
    batches, and a batch stopped half-way is redone in a new attempt that
    readers pick instead of the incomplete one. ``stop_after`` ends the run
    after that many batches. Returns the tokens loaded by this run.
    """
    from tablewright.sources.publish import publish_once

    spark = raw.sparkSession
    labels = [r[0] for r in raw.select("Load_Batch").distinct().orderBy(F.col("Load_Batch").asc_nulls_first()).collect()]
    done = set(loaded_batches(spark, table_root))
    pending = [label for label in labels if _batch_token(label) not in done]
    if not pending:
        return []
    # Stage the pending batches once, a folder for each, so that each batch reads
    # only its own rows. Folders are named by token, as a folder name cannot tell
    # an empty batch name from a missing one; large batches spread over tasks.
    staged_path = fresh_folder(spark, "enrollment_staging")
    token = F.coalesce(F.concat(F.lit("b-"), F.lower(F.hex(F.encode("Load_Batch", "utf-8")))), F.lit("null"))
    tokens = [_batch_token(label) for label in pending[:stop_after]]
    tagged = raw.withColumn("batch_token", token).where(F.col("batch_token").isin(tokens))
    tagged.hint("rebalance", F.col("batch_token")).write.mode("errorifexists").partitionBy("batch_token").parquet(staged_path)
    staged = spark.read.schema(tagged.schema).parquet(staged_path)
    loaded: list[str] = []
    for name in tokens:
        rows = staged.where(F.col("batch_token") == name)
        typed = rows.select(
            *conformed_columns(rows, ENROLLMENT_TRENDS),
            q("Load_Batch"),
            cast_failure_array(rows, ENROLLMENT_TRENDS).alias(QUARANTINE_COLUMN),
        )
        publish_once(typed, [f"{table_root}/batches"], name)
        loaded.append(name)
    return loaded


def _loaded_paths(spark: SparkSession, table_root: str) -> list[str]:
    from tablewright.sources.publish import completed_copy

    return [completed_copy(spark, f"{table_root}/batches", t) for t in loaded_batches(spark, table_root)]


def read_loaded_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed table: one complete attempt per loaded batch."""
    schema = ENROLLMENT_TRENDS.spark_schema().add("Load_Batch", "string")
    paths = _loaded_paths(spark, table_root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths).select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Cells of loaded batches that failed to convert: Key_Cp_Id, Month, County, column, value, Load_Batch."""
    paths = _loaded_paths(spark, table_root)
    if not paths:
        return spark.createDataFrame([], "Key_Cp_Id string, Month string, County string, column string, "
                                         "value string, Load_Batch string")
    t = spark.read.parquet(*paths)
    return t.select("Key_Cp_Id", "Month", "County", "Load_Batch", F.explode(QUARANTINE_COLUMN).alias("f")).select(
        "Key_Cp_Id", "Month", "County", "f.column", "f.value", "Load_Batch"
    )


def enrollment_batch_load(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load every enrollment batch (restartable) and return the typed table."""
    root = table_root or fresh_folder(spark, "enrollment_batch_load")
    load_enrollment_batches(_raw(spark, tables_dir), root)
    return read_loaded_table(spark, root)


def enrollment_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan, county and month: enrollments against the plan-county's previous month.

    Months are first summed per (plan, county, month), so each window
    partition holds at most one row per month. ``previous_month`` is the
    latest earlier month present; ``change`` is NULL when either side is.
    Month text sorts as time ('YYYY-MM').
    """
    conformed = conform_enrollment(_raw(spark, tables_dir))
    monthly = conformed.groupBy("Key_Cp_Id", "County", "Month").agg(F.sum("enrollments").alias("enrollments"))
    # A row without a month neither has nor is anyone's previous month.
    w = Window.partitionBy("Key_Cp_Id", "County", F.col("Month").isNull()).orderBy("Month")
    return monthly.select(
        "Key_Cp_Id", "County", "Month", "enrollments",
        F.lag("Month").over(w).alias("previous_month"),
        F.lag("enrollments").over(w).alias("previous_enrollments"),
    ).withColumn("change", F.col("enrollments") - F.col("previous_enrollments"))


def guarded_load(rows: DataFrame, table: DeclaredTable, folder: str,
                 parents: dict[str, tuple[str, DataFrame]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the rows that keep every declared constraint; quarantine the others whole, with their reasons.

    Writes ``<folder>/table`` (declared columns and types) and
    ``<folder>/quarantine``. Returns both as written.
    """
    spark = rows.sparkSession
    typed = conform_table(rows, table)
    checked = check_constraints(typed, table, parents)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(f"{folder}/table")
    checked.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return (spark.read.schema(table.spark_schema()).parquet(f"{folder}/table"),
            spark.read.schema(checked.schema).parquet(f"{folder}/quarantine"))


def constraint_guarded_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load clients and users, refusing rows that break a declared constraint; one row per input row says why.

    Users are checked against the clients that were loaded, so users of a refused
    client are refused too.
    """
    base = out_dir or fresh_folder(spark, "constraint_guarded_load")
    clients = guarded_load(read_table(spark, tables_dir, "client_org_details"), CLIENT_ORG_DETAILS, f"{base}/clients")
    users = guarded_load(read_table(spark, tables_dir, "user_details"), USER_DETAILS, f"{base}/users",
                         {CLIENT_ORG_DETAILS.name: ("client", clients[0])})
    none = F.array().cast("array<string>")
    parts = [
        rows.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key"), F.lit(loaded).alias("loaded"),
                    (none if loaded else F.col("reasons")).alias("reasons"))
        for name, key, both in (("client_org_details", "ClientID", clients), ("user_details", "UserId", users))
        for rows, loaded in zip(both, (True, False))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def market_share(conformed: DataFrame) -> DataFrame:
    """Each parent organization's enrollment, share and rank within its state and month.

    The facts are summed up by organization first, so a window holds one row for
    each organization, however large the state.
    """
    sums = conformed.dropDuplicates().groupBy("State", "Month", "Parent_Organization").agg(
        F.sum(F.coalesce("enrollments", F.lit(0.0))).alias("enrollments"), F.count_if(F.col("enrollments").isNull()).alias("missing_rows"))
    market = Window.partitionBy("State", "Month")
    total = F.sum("enrollments").over(market)
    return sums.withColumns({
        "share": F.when(total != 0, F.col("enrollments") / total),
        "rank": F.rank().over(market.orderBy(F.desc("enrollments"))),
    })


def enrollment_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent organization's enrollment, share and rank per state and month; suppressed counts add nothing."""
    return market_share(conform_enrollment(_raw(spark, tables_dir)))
