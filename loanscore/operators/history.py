"""Applicant history features and referential checks.

Both child tables (earlier applications, instalments) are many-to-one on the
applicant and are reduced to one row per applicant *before* joining. The
reductions are algebraic (count, sum, mean), so Spark combines them map-side:
an applicant owning a large share of all rows costs one partial row per task,
not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscore.functions.columns import loan_duration
from loanscore.operators.profile import distinct_rows

KEY = "SK_ID_CURR"

# Earlier-application measures averaged per applicant (after LOAN_DURATION).
PREV_MEASURES = ("AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_DECISION", "CNT_PAYMENT")

# Instalment measures averaged per applicant.
INSTALLMENT_MEASURES = ("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT")

# Composite key of one instalment.
INSTALLMENT_KEY = ("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")

PREV_FEATURES = tuple(["prev_avg_LOAN_DURATION"] + [f"prev_avg_{c}" for c in PREV_MEASURES])
INSTALLMENT_FEATURES = tuple(f"inst_avg_{c}" for c in INSTALLMENT_MEASURES)
FEATURE_TABLE_COLUMNS = (
    (KEY, "label", "AMT_CREDIT", "AMT_ANNUITY", "LOAN_DURATION") + PREV_FEATURES + INSTALLMENT_FEATURES
)


def prev_application_means(prev: DataFrame) -> DataFrame:
    """Per applicant: number of earlier applications and seven means.

    Means skip nulls; LOAN_DURATION is a mean of per-loan ratios, not a ratio
    of means.
    """
    return prev.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_prev"),
        F.avg(loan_duration()).alias("prev_avg_LOAN_DURATION"),
        *[F.avg(F.col(c).cast("double")).alias(f"prev_avg_{c}") for c in PREV_MEASURES],
    )


def installment_means(inst: DataFrame) -> DataFrame:
    """Per applicant: number of instalment rows and four means over all of them."""
    return inst.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"inst_avg_{c}") for c in INSTALLMENT_MEASURES],
    )


def attach_history(base: DataFrame, *aggregates: DataFrame, key: str = KEY) -> DataFrame:
    """Left-join per-applicant aggregates; applicants without history stay."""
    out = base
    for agg in aggregates:
        out = out.join(agg, key, "left")
    return out


def feature_table(
    app: DataFrame,
    prev: DataFrame,
    inst: DataFrame,
    extra_columns: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """One row per applicant: current-loan duration and history means, gaps set to 0.

    ``app`` may hold identical repeated rows; one row per SK_ID_CURR is kept.
    ``extra_columns`` are further application columns carried along (numeric
    ones are zero-filled too, strings keep their nulls).
    """
    extras = [c for c in extra_columns if c not in FEATURE_TABLE_COLUMNS and c not in (KEY, "TARGET")]
    base = distinct_rows(
        app.select(KEY, "TARGET", "AMT_CREDIT", "AMT_ANNUITY", *extras), KEY
    ).select(
        KEY,
        F.col("TARGET").alias("label"),
        F.col("AMT_CREDIT").cast("double").alias("AMT_CREDIT"),
        F.col("AMT_ANNUITY").cast("double").alias("AMT_ANNUITY"),
        loan_duration().alias("LOAN_DURATION"),
        *extras,
    )
    joined = attach_history(
        base,
        prev_application_means(prev).drop("n_prev"),
        installment_means(inst).drop("n_rows"),
    )
    from loanscore.functions.columns import numeric_columns

    numeric_extras = numeric_columns(joined.select(*extras).schema) if extras else []
    fill_cols = list(FEATURE_TABLE_COLUMNS[2:]) + numeric_extras
    return joined.na.fill(0, subset=fill_cols).select(*FEATURE_TABLE_COLUMNS, *extras)


def loan_durations(app: DataFrame, prev: DataFrame) -> DataFrame:
    """Loan duration of every current (deduplicated) and every earlier application."""
    current = distinct_rows(app.select(KEY, "AMT_CREDIT", "AMT_ANNUITY"), KEY).select(
        F.lit("application").alias("table_name"),
        F.col(KEY).alias("record_id"),
        F.col(KEY).alias("sk_id_curr"),
        loan_duration().alias("loan_duration"),
    )
    earlier = prev.select(
        F.lit("prev_application").alias("table_name"),
        F.col("SK_ID_PREV").alias("record_id"),
        F.col(KEY).alias("sk_id_curr"),
        loan_duration().alias("loan_duration"),
    )
    return current.unionByName(earlier)


def history_coverage(app: DataFrame, prev: DataFrame, inst: DataFrame) -> DataFrame:
    """Applicants without history, and history applicants missing from ``app``.

    The three key sets are tagged, unioned and grouped once by applicant: one
    shuffle of distinct keys, no join.
    """
    def tagged(df: DataFrame, a: int, p: int, i: int) -> DataFrame:
        return df.select(KEY, F.lit(a).alias("a"), F.lit(p).alias("p"), F.lit(i).alias("i"))

    keys = (
        tagged(app, 1, 0, 0)
        .unionByName(tagged(prev, 0, 1, 0))
        .unionByName(tagged(inst, 0, 0, 1))
        .groupBy(KEY)
        .agg(F.max("a").alias("a"), F.max("p").alias("p"), F.max("i").alias("i"))
    )
    return keys.agg(
        F.count_if(F.col("a") == 1).alias("n_applicants"),
        F.count_if((F.col("a") == 1) & (F.col("p") == 0)).alias("n_without_prev"),
        F.count_if((F.col("a") == 1) & (F.col("i") == 0)).alias("n_without_installment"),
        F.count_if((F.col("a") == 0) & (F.col("p") == 1)).alias("n_prev_unknown"),
        F.count_if((F.col("a") == 0) & (F.col("i") == 1)).alias("n_installment_unknown"),
    )


def _missing_references(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows (and distinct ids) whose ``key`` is absent from ``parent``.

    Child and parent ids are tagged, unioned and grouped once: no join, so the
    optimizer cannot move it below the pre-aggregation, and a hot id collapses
    map-side into one partial row per task.
    """
    tagged = child.select(key, F.lit(1).alias("n"), F.lit(0).alias("known")).unionByName(
        parent.select(key, F.lit(0).alias("n"), F.lit(1).alias("known"))
    )
    per_key = tagged.groupBy(key).agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    return per_key.where(F.col("known") == 0).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
    ).select(F.lit(name).alias("check_name"), "n_rows", "n_keys")


def orphan_references(app: DataFrame, prev: DataFrame, inst: DataFrame) -> DataFrame:
    """Four referential checks: rows and distinct ids pointing nowhere or to the wrong applicant."""
    inst_pairs = inst.groupBy("SK_ID_PREV", KEY).agg(F.count(F.lit(1)).alias("n"))
    prev_owner = prev.select("SK_ID_PREV", F.col(KEY).alias("owner"))
    # Instalment rows are first counted per (loan, applicant) pair, so the join
    # with the loans runs over distinct pairs, never over a hot loan's rows.
    mismatch = (
        inst_pairs.join(prev_owner, "SK_ID_PREV", "inner")
        .where(~F.col(KEY).eqNullSafe(F.col("owner")))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count_distinct("SK_ID_PREV").cast("bigint").alias("n_keys"),
        )
        .select(F.lit("installment.applicant_mismatch").alias("check_name"), "n_rows", "n_keys")
    )
    return (
        _missing_references(prev, app, KEY, "prev_application.SK_ID_CURR")
        .unionByName(_missing_references(inst, app, KEY, "installment.SK_ID_CURR"))
        .unionByName(_missing_references(inst, prev, "SK_ID_PREV", "installment.SK_ID_PREV"))
        .unionByName(mismatch)
    )


def repayment_behaviour(inst: DataFrame) -> DataFrame:
    """How each applicant paid earlier loans: instalments late or unpaid, longest delay, amounts due and paid.

    Identical rows count once; rows with the same instalment key are parts of one
    instalment, late if its last payment came after it was due. Both groupings combine
    before the shuffle, so an applicant with very many instalments stays cheap.
    """
    instalments = inst.distinct().groupBy(KEY, *INSTALLMENT_KEY).agg(
        F.max("DAYS_INSTALMENT").alias("due_day"),
        F.max("DAYS_ENTRY_PAYMENT").alias("paid_day"),
        F.max("AMT_INSTALMENT").alias("due"),
        F.sum("AMT_PAYMENT").alias("paid"),
    )
    delay = F.greatest(F.col("paid_day") - F.col("due_day"), F.lit(0.0))
    return instalments.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_instalments"),
        F.count_if(F.col("paid_day").isNull()).cast("bigint").alias("n_unpaid"),
        F.count_if(F.col("paid_day") > F.col("due_day")).cast("bigint").alias("n_late"),
        F.coalesce(F.max(F.when(F.col("paid_day").isNotNull(), delay)), F.lit(0.0)).alias("max_days_late"),
        F.sum("due").alias("total_due"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("total_paid"),
    )


def loan_survival(prev: DataFrame, inst: DataFrame) -> DataFrame:
    """By age of the loan in years: the share of earlier loans paid on time up to each instalment number.

    A loan is at risk until its first missed instalment or its last one; ``on_time`` is the
    product of the shares that missed none (Kaplan-Meier). Rows with the same instalment key
    are parts of one instalment, missed if its last payment came late or never. Each loan is
    reduced to where it ends before loans are counted, so the windows see a row per
    year and instalment number only.
    """
    loan, number = "SK_ID_PREV", F.col("NUM_INSTALMENT_NUMBER")
    decided = prev.groupBy(loan).agg(F.floor(-F.max("DAYS_DECISION") / 365).cast("int").alias("years_ago"))
    instalments = inst.groupBy(*INSTALLMENT_KEY).agg(
        F.coalesce(F.max("DAYS_ENTRY_PAYMENT") > F.max("DAYS_INSTALMENT"), F.lit(True)).alias("missed"))
    numbered = instalments.select(loan, number.cast("int").alias("n"), "missed").join(decided, loan)
    loans = numbered.groupBy(loan, "years_ago").agg(F.min(F.when(F.col("missed"), F.col("n"))).alias("miss"), F.max("n").alias("last"))
    ends = loans.select("years_ago", F.coalesce("miss", "last").alias("n"), F.lit(1).alias("ended"), F.col("miss").isNotNull().cast("int").alias("missed"))
    per_number = ends.union(numbered.select("years_ago", "n", F.lit(0), F.lit(0)).distinct()).groupBy("years_ago", "n").agg(
        F.sum("ended").alias("ended"), F.sum("missed").alias("n_missed"))
    year = Window.partitionBy("years_ago")
    at_risk = per_number.withColumn("n_at_risk", F.sum("ended").over(year.orderBy(F.desc("n")))).where("n_at_risk > 0")
    return at_risk.select(
        "years_ago", F.col("n").alias("instalment_number"), "n_at_risk", "n_missed",
        F.product(1 - F.col("n_missed") / F.col("n_at_risk")).over(year.orderBy("n")).alias("on_time"))


def installment_key_duplicates(inst: DataFrame) -> DataFrame:
    """Instalment keys on two or more rows, with distinct-row counts and total payment.

    Identical rows are collapsed first (nulls equal), then grouped by key.
    """
    full = inst.groupBy(*inst.columns).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("AMT_PAYMENT").alias("paid"),
    )
    return (
        full.groupBy(*INSTALLMENT_KEY)
        .agg(
            F.sum("c").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
            F.sum("paid").alias("total_payment"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Reference SQL (DuckDB): per-applicant means of earlier applications.
PREV_APPLICATION_MEANS_SQL = """
SELECT SK_ID_CURR, count(*) AS n_prev,
       avg(AMT_CREDIT / nullif(AMT_ANNUITY, 0)) AS prev_avg_LOAN_DURATION,
       avg(AMT_ANNUITY) AS prev_avg_AMT_ANNUITY, avg(AMT_APPLICATION) AS prev_avg_AMT_APPLICATION,
       avg(AMT_CREDIT) AS prev_avg_AMT_CREDIT, avg(AMT_GOODS_PRICE) AS prev_avg_AMT_GOODS_PRICE,
       avg(DAYS_DECISION) AS prev_avg_DAYS_DECISION, avg(CNT_PAYMENT) AS prev_avg_CNT_PAYMENT
FROM prev_application GROUP BY SK_ID_CURR
"""

# Reference SQL (DuckDB): per-applicant means of instalments.
INSTALLMENT_MEANS_SQL = """
SELECT SK_ID_CURR, count(*) AS n_rows,
       avg(DAYS_INSTALMENT) AS inst_avg_DAYS_INSTALMENT, avg(DAYS_ENTRY_PAYMENT) AS inst_avg_DAYS_ENTRY_PAYMENT,
       avg(AMT_INSTALMENT) AS inst_avg_AMT_INSTALMENT, avg(AMT_PAYMENT) AS inst_avg_AMT_PAYMENT
FROM installment GROUP BY SK_ID_CURR
"""

# Reference SQL (DuckDB): the applicant feature table.
FEATURE_TABLE_SQL = f"""
WITH app AS (SELECT DISTINCT SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY FROM application),
p AS ({PREV_APPLICATION_MEANS_SQL}),
i AS ({INSTALLMENT_MEANS_SQL})
SELECT app.SK_ID_CURR, app.TARGET AS label,
  coalesce(app.AMT_CREDIT, 0) AS AMT_CREDIT, coalesce(app.AMT_ANNUITY, 0) AS AMT_ANNUITY,
  coalesce(app.AMT_CREDIT / nullif(app.AMT_ANNUITY, 0), 0) AS LOAN_DURATION,
  coalesce(p.prev_avg_LOAN_DURATION, 0) AS prev_avg_LOAN_DURATION,
  coalesce(p.prev_avg_AMT_ANNUITY, 0) AS prev_avg_AMT_ANNUITY,
  coalesce(p.prev_avg_AMT_APPLICATION, 0) AS prev_avg_AMT_APPLICATION,
  coalesce(p.prev_avg_AMT_CREDIT, 0) AS prev_avg_AMT_CREDIT,
  coalesce(p.prev_avg_AMT_GOODS_PRICE, 0) AS prev_avg_AMT_GOODS_PRICE,
  coalesce(p.prev_avg_DAYS_DECISION, 0) AS prev_avg_DAYS_DECISION,
  coalesce(p.prev_avg_CNT_PAYMENT, 0) AS prev_avg_CNT_PAYMENT,
  coalesce(i.inst_avg_DAYS_INSTALMENT, 0) AS inst_avg_DAYS_INSTALMENT,
  coalesce(i.inst_avg_DAYS_ENTRY_PAYMENT, 0) AS inst_avg_DAYS_ENTRY_PAYMENT,
  coalesce(i.inst_avg_AMT_INSTALMENT, 0) AS inst_avg_AMT_INSTALMENT,
  coalesce(i.inst_avg_AMT_PAYMENT, 0) AS inst_avg_AMT_PAYMENT
FROM app LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
"""

# Reference SQL (DuckDB): loan duration of every current and earlier application.
LOAN_DURATION_SQL = """
SELECT 'application' AS table_name, SK_ID_CURR AS record_id, SK_ID_CURR AS sk_id_curr,
       AMT_CREDIT / nullif(AMT_ANNUITY, 0) AS loan_duration
FROM (SELECT DISTINCT SK_ID_CURR, AMT_CREDIT, AMT_ANNUITY FROM application)
UNION ALL
SELECT 'prev_application', SK_ID_PREV, SK_ID_CURR, AMT_CREDIT / nullif(AMT_ANNUITY, 0) FROM prev_application
"""

# Reference SQL (DuckDB): history coverage counts.
HISTORY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT SK_ID_CURR FROM application),
p AS (SELECT DISTINCT SK_ID_CURR FROM prev_application),
i AS (SELECT DISTINCT SK_ID_CURR FROM installment)
SELECT (SELECT count(*) FROM a) AS n_applicants,
       (SELECT count(*) FROM a WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM p)) AS n_without_prev,
       (SELECT count(*) FROM a WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM i)) AS n_without_installment,
       (SELECT count(*) FROM p WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM a)) AS n_prev_unknown,
       (SELECT count(*) FROM i WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM a)) AS n_installment_unknown
"""

# Reference SQL (DuckDB): referential checks.
ORPHAN_REFERENCES_SQL = """
SELECT 'prev_application.SK_ID_CURR' AS check_name, count(*) AS n_rows, count(DISTINCT SK_ID_CURR) AS n_keys
FROM prev_application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application)
UNION ALL
SELECT 'installment.SK_ID_CURR', count(*), count(DISTINCT SK_ID_CURR)
FROM installment WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application)
UNION ALL
SELECT 'installment.SK_ID_PREV', count(*), count(DISTINCT SK_ID_PREV)
FROM installment WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prev_application)
UNION ALL
SELECT 'installment.applicant_mismatch', count(*), count(DISTINCT i.SK_ID_PREV)
FROM installment i JOIN prev_application p ON i.SK_ID_PREV = p.SK_ID_PREV
WHERE i.SK_ID_CURR <> p.SK_ID_CURR
"""

# Reference SQL (DuckDB): repeated instalment keys.
INSTALLMENT_KEY_DUPLICATES_SQL = """
WITH g AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, count(*) AS n_rows, sum(AMT_PAYMENT) AS total_payment
  FROM installment GROUP BY ALL
),
d AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT * FROM installment) GROUP BY ALL
)
SELECT g.SK_ID_PREV, g.NUM_INSTALMENT_VERSION, g.NUM_INSTALMENT_NUMBER, g.n_rows, d.n_distinct_rows, g.total_payment
FROM g JOIN d ON g.SK_ID_PREV = d.SK_ID_PREV AND g.NUM_INSTALMENT_VERSION = d.NUM_INSTALMENT_VERSION
  AND g.NUM_INSTALMENT_NUMBER = d.NUM_INSTALMENT_NUMBER
WHERE g.n_rows >= 2
"""

REPAYMENT_BEHAVIOUR_SQL = """
WITH i AS (
  SELECT SK_ID_CURR, max(DAYS_INSTALMENT) AS due_day, max(DAYS_ENTRY_PAYMENT) AS paid_day,
         max(AMT_INSTALMENT) AS due, sum(AMT_PAYMENT) AS paid
  FROM (SELECT DISTINCT * FROM installment)
  GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
)
SELECT SK_ID_CURR, count(*) AS n_instalments, count(*) FILTER (WHERE paid_day IS NULL) AS n_unpaid,
       count(*) FILTER (WHERE paid_day > due_day) AS n_late,
       coalesce(max(paid_day - due_day) FILTER (WHERE paid_day > due_day), 0) AS max_days_late,
       sum(due) AS total_due, coalesce(sum(paid), 0) AS total_paid
FROM i GROUP BY SK_ID_CURR
"""

LOAN_SURVIVAL_SQL = """
WITH i AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER AS n,
         coalesce(max(DAYS_ENTRY_PAYMENT) > max(DAYS_INSTALMENT), true) AS missed
  FROM installment GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
),
p AS (SELECT SK_ID_PREV, floor(-max(DAYS_DECISION) / 365) AS years_ago FROM prev_application GROUP BY SK_ID_PREV),
loans AS (SELECT SK_ID_PREV, years_ago, max(n) AS last, min(n) FILTER (WHERE missed) AS miss FROM i JOIN p USING (SK_ID_PREV) GROUP BY ALL),
numbers AS (SELECT DISTINCT years_ago, n FROM i JOIN p USING (SK_ID_PREV)),
r AS (
  SELECT years_ago, n, count(*) AS n_at_risk, count(*) FILTER (WHERE miss = n) AS n_missed
  FROM numbers JOIN loans USING (years_ago) WHERE last >= n AND (miss IS NULL OR miss >= n) GROUP BY ALL
)
SELECT CAST(years_ago AS INT) AS years_ago, CAST(n AS INT) AS instalment_number, n_at_risk, n_missed,
       product(1 - n_missed / n_at_risk) OVER (PARTITION BY years_ago ORDER BY n) AS on_time
FROM r
"""
