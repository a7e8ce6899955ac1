"""How tenants and users use the product, from the published warehouse.

The fact points to user versions, so one person can stand behind several
``user_sk``.  Each report first shrinks the fact by its surrogate keys and only
then joins the dimensions, so that the joins see far fewer rows than events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best

WEEK_DAYS, MONTH_DAYS = 7, 30


def active_users(fact: DataFrame, dim_tenant: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Distinct users of a day and of the 7 and 30 days ending with it.

    One row per tenant and date with at least one user in the last 30 days, and
    per date with ``tenant_id`` NULL for all tenants together.  A day of activity
    raises each count on that day and lowers it when its window ends or the user
    is active again, so running sums give the counts without listing every user
    for every day.
    """
    days = (
        fact.select("tenant_sk", "user_sk", F.to_date("used_at").alias("date")).distinct()
        .join(dim_user.select("user_sk", "user_id"), "user_sk").select("tenant_sk", "user_id", "date").distinct()
    )
    everywhere = days.select(F.lit(None).cast("long").alias("tenant_sk"), "user_id", "date").distinct()
    again = F.lead("date").over(Window.partitionBy("tenant_sk", "user_id").orderBy("date"))

    def ends(length: int):
        return F.least(F.date_add("date", length), "again")

    def step(date, daily: int, weekly: int, monthly: int):
        return F.struct(
            date.alias("date"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"),
            F.lit(monthly).alias("monthly"),
        )

    steps = days.unionByName(everywhere).withColumn("again", again).select(
        "tenant_sk",
        F.inline(F.array(
            step(F.col("date"), 1, 1, 1), step(ends(1), -1, 0, 0), step(ends(WEEK_DAYS), 0, -1, 0),
            step(ends(MONTH_DAYS), 0, 0, -1),
        )),
    )
    counts = ("daily", "weekly", "monthly")
    changes = steps.groupBy("tenant_sk", "date").agg(*[F.sum(c).alias(c) for c in counts])
    in_order = Window.partitionBy("tenant_sk").orderBy("date")
    last_day = fact.agg(F.max(F.to_date("used_at"))).first()[0]
    until = F.least(F.date_sub(F.lead("date").over(in_order), 1), F.lit(last_day).cast("date"))
    held = changes.select(
        "tenant_sk", "date", until.alias("until"), *[F.sum(c).over(in_order).alias(f"{c}_users") for c in counts]
    ).where("monthly_users > 0 and date <= until")
    return (
        held.join(dim_tenant.select("tenant_sk", "tenant_id"), "tenant_sk", "left")
        .select("tenant_id", F.explode(F.sequence("date", "until")).alias("date"), *[f"{c}_users" for c in counts])
    )


def user_retention(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Users per week of first usage and how many came back in each later week.

    Weeks start on Monday.  Weeks in which nobody of a cohort returned are
    included, up to the last week with any event.
    """
    week = F.to_date(F.date_trunc("week", "used_at"))
    weeks = (
        fact.select("user_sk", week.alias("week")).distinct()
        .join(dim_user.select("user_sk", "user_id"), "user_sk").select("user_id", "week").distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    returned = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    last_week = fact.agg(F.max(week)).first()[0]
    sizes = returned.where("weeks_later = 0").select("cohort_week", F.col("users").alias("size"))
    later = (F.datediff(F.lit(last_week).cast("date"), "cohort_week") / 7).cast("int")
    every_week = sizes.select("cohort_week", "size", F.explode(F.sequence(F.lit(0), later)).alias("weeks_later"))
    users = F.coalesce("users", F.lit(0).cast("long"))
    return every_week.join(returned, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", users.alias("users"), (users / F.col("size")).alias("retention")
    )


def feature_adoption(
    fact: DataFrame, dim_tenant: DataFrame, dim_user: DataFrame, dim_feature: DataFrame
) -> DataFrame:
    """First use and share of users for every pair of a tenant and a feature.

    The result holds every pair by definition, unused ones included; the feature
    list has a fixed, small size.
    """
    used = (
        fact.groupBy("tenant_sk", "feature_sk", "user_sk").agg(F.min("used_at").alias("used_at"))
        .join(dim_user.select("user_sk", "user_id"), "user_sk")
        .groupBy("tenant_sk", "feature_sk", "user_id").agg(F.min("used_at").alias("used_at"))
    )
    per_feature = used.groupBy("tenant_sk", "feature_sk").agg(
        F.min("used_at").alias("first_used_at"), F.count(F.lit(1)).alias("users")
    )
    per_tenant = used.select("tenant_sk", "user_id").distinct().groupBy("tenant_sk").agg(
        F.count(F.lit(1)).alias("tenant_users")
    )
    tenants = dim_tenant.select("tenant_sk", "tenant_id").join(per_tenant, "tenant_sk", "left")
    users = F.coalesce("users", F.lit(0).cast("long"))
    return (
        tenants.crossJoin(dim_feature.select("feature_sk", "feature_id"))
        .join(per_feature, ["tenant_sk", "feature_sk"], "left")
        .select("tenant_id", "feature_id", "first_used_at", users.alias("users"),
                (users / F.col("tenant_users")).alias("user_share"))
    )


def usage_by_plan_history(
    fact: DataFrame, dim_tenant: DataFrame, dim_user: DataFrame, tenant_rows: DataFrame
) -> DataFrame:
    """Usage per month and the plan that the tenant had on the day of the event.

    ``tenant_rows`` holds all tenant exports.  An event before the first export
    that names its tenant has no plan.
    """
    exported = keep_best(
        tenant_rows.select("batch_date", "tenant_id", "name", "plan", "region", "created_at"),
        ["batch_date", "tenant_id"], [F.col("created_at").desc_nulls_last()],
        tie_columns=["tenant_id", "name", "plan", "region", "created_at"],
    )
    following = F.lead("batch_date").over(Window.partitionBy("tenant_id").orderBy("batch_date"))
    plans = (
        exported.withColumn("until", following).join(dim_tenant.select("tenant_sk", "tenant_id"), "tenant_id")
        .select(F.col("tenant_sk").alias("of_tenant"), "plan", F.col("batch_date").alias("since"), "until")
    )
    daily = fact.groupBy("tenant_sk", "user_sk", F.to_date("used_at").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    in_force = (
        (F.col("tenant_sk") == F.col("of_tenant")) & (F.col("date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    )
    return (
        daily.join(plans, in_force, "left").join(dim_user.select("user_sk", "user_id"), "user_sk")
        .groupBy(F.to_date(F.date_trunc("month", "date")).alias("month"), "plan")
        .agg(F.sum("n").alias("usage_events"), F.count_distinct("tenant_sk").alias("tenants"),
             F.count_distinct("user_id").alias("users"))
    )


def usage_tenant_mismatch(fact: DataFrame, dim_tenant: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Events credited to another tenant than their user belonged to that day."""
    versions = dim_user.where("tenant_id is not null").select(
        "user_sk", "user_id", F.col("tenant_id").alias("user_tenant_id")
    )
    return (
        fact.join(dim_tenant.select("tenant_sk", "tenant_id"), "tenant_sk").join(versions, "user_sk")
        .where("tenant_id != user_tenant_id").select("usage_id", "used_at", "user_id", "tenant_id", "user_tenant_id")
    )
