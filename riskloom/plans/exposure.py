"""What was in force when: covers held at an event, exposure periods, claim rates and lapse survival.

All of it rests on the timeline of each cover: a change counts from its time until that of the
cover's next change. What happened later never alters what an earlier date sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import MICROS_PER_SECOND, micros_between
from riskloom.operators.history import prior_totals
from riskloom.operators.latest import latest_per_key
from riskloom.plans.lapse import COVERAGE_COLUMNS, COVERAGE_KEY, change_order, month_number
from riskloom.sources.partitions import month_start_literal, next_month

#: Twelve average Gregorian months.
YEAR_MICROS = 31_556_952 * MICROS_PER_SECOND


def cover_timeline(coverages: DataFrame) -> DataFrame:
    """Changes of every cover with ``until``, the time of the next one (null for the last); one change for each instant."""
    order = [*change_order(), F.col("crtable").desc_nulls_last(), F.col("lifcnum").desc_nulls_last()]
    changes = latest_per_key(coverages.select(*COVERAGE_COLUMNS), [*COVERAGE_KEY, "datime"], order)
    return changes.withColumn("until", F.lead("datime").over(Window.partitionBy(*COVERAGE_KEY).orderBy("datime")))


def is_main_cover() -> Column:
    return (F.col("life") == 1) & (F.col("coverage") == 1)


# ---------------------------------------------------------------- covers held at a claim


def claim_covers_held(labels: DataFrame, coverages: DataFrame) -> DataFrame:
    """Every claim with the covers that its insured held just before the event.

    A client begins to hold a code when a cover in that client's name comes into force and ceases to
    when the cover next changes. These steps and the events are put in one order of time for each
    client and code, where running totals tell how many covers of the code each event sees. No
    claim is compared with single covers, so a client with many of both costs no more than a sort.
    """
    held = cover_timeline(coverages).where((F.col("statcode") == "IF") & F.col("lifcnum").isNotNull() & F.col("crtable").isNotNull())
    holding = F.struct(F.col("lifcnum").alias("client"), F.col("crtable").alias("code")).alias("holding")
    step = F.explode(F.array(F.struct(F.col("datime").alias("time"), F.lit(1).alias("covers")), F.struct(F.col("until").alias("time"), F.lit(-1).alias("covers"))))
    steps = (held.select(holding, step.alias("step")).select("holding", "step.*").where(F.col("time").isNotNull())
             .groupBy("holding", "time").agg(F.count(F.lit(1)).alias("rows"), F.sum("covers").alias("covers")))
    events = labels.where(F.col("la_num").isNotNull()).select(F.col("la_num").alias("client"), F.col("eventdate").alias("time")).distinct()
    # A client has few different codes, whatever the number of covers.
    asked = steps.select("holding").distinct().select("holding", "holding.client").join(events, "client").select("holding", "time")
    seen = (prior_totals(steps, asked, "holding", "time", ["covers"]).where(F.col("prior_covers") > 0)
            .join(asked, ["holding", "time"], "left_semi"))
    baskets = seen.groupBy(F.col("holding.client").alias("la_num"), F.col("time").alias("eventdate")).agg(
        F.array_sort(F.collect_list(F.struct("holding.code", "prior_covers"))).alias("codes"), F.sum("prior_covers").alias("n_codes"))
    listed = F.flatten(F.transform("codes", lambda c: F.array_repeat(c["code"], c["prior_covers"].cast("int"))))
    return (labels.select("polno", "la_num", "claimtype", "eventdate", "label1").join(baskets, ["la_num", "eventdate"], "left")
            .select("polno", "la_num", "claimtype", "eventdate", "label1", F.array_join(listed, ",").alias("basket"),
                    F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes")))


# ---------------------------------------------------------------- exposure


def merged_periods(spans: DataFrame, key: str) -> DataFrame:
    """The longest unbroken periods of the ``spans`` (start_time, end_time) of each ``key``; touching ones are one."""
    by_start = Window.partitionBy(key).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_time") > reached, F.lit(True)).cast("int")
    return (spans.where("start_time < end_time").withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(by_start))
            .groupBy(key, "_period").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")).drop("_period"))


def policy_exposure_periods(coverages: DataFrame, policies: DataFrame, first: int, last: int) -> DataFrame:
    """Unbroken periods in which any cover of a policy was in force, within the months ``first..last`` of the changes.

    Before its first change the main cover counts as in force since the policy was issued.
    """
    begin, end = month_start_literal(first), month_start_literal(next_month(last))
    timeline = cover_timeline(coverages)
    changed = timeline.where(F.col("statcode") == "IF").select("policyid", F.col("datime").alias("start_time"), F.coalesce("until", end).alias("end_time"))
    main = timeline.where(is_main_cover()).groupBy("policyid").agg(F.min("datime").alias("end_time"))
    before = main.join(policies.where(F.col("issue_date").isNotNull()), "policyid").select("policyid", F.greatest("issue_date", begin).alias("start_time"), "end_time")
    periods = merged_periods(changed.unionByName(before), "policyid")
    return periods.withColumn("exposure_years", micros_between("start_time", "end_time") / YEAR_MICROS)


def main_products(coverages: DataFrame) -> DataFrame:
    """Present code of each policy's main cover."""
    return cover_timeline(coverages.where(is_main_cover())).where(F.col("until").isNull()).select("policyid", F.col("crtable").alias("product"))


def claim_experience_study(periods: DataFrame, policies: DataFrame, claims: DataFrame, products: DataFrame) -> DataFrame:
    """Claims and exposed time by main cover and policy year. Time before a policy's issue and claims outside its exposure don't count."""
    issued = policies.where(F.col("issue_date").isNotNull()).select("policyid", "issue_date")
    # All times are microseconds since the policy's issue.
    since = periods.join(issued, "policyid").select(
        "policyid", F.greatest(micros_between("issue_date", "start_time"), F.lit(0)).alias("a"), micros_between("issue_date", "end_time").alias("b")).where("a < b")
    year = F.explode(F.sequence(F.floor(F.col("a") / YEAR_MICROS), F.floor((F.col("b") - 1) / YEAR_MICROS)))
    pieces = since.withColumn("year", year).select(
        "policyid", "year", F.greatest("a", F.col("year") * YEAR_MICROS).alias("a"), F.least("b", (F.col("year") + 1) * YEAR_MICROS).alias("b"))
    events = (claims.distinct().where(F.col("eventdate").isNotNull()).join(issued, F.col("polno") == F.col("policyid"))
              .select("policyid", micros_between("issue_date", "eventdate").alias("at")).withColumn("year", F.floor(F.col("at") / YEAR_MICROS)))
    counted = (events.join(pieces, ["policyid", "year"]).where((F.col("at") >= F.col("a")) & (F.col("at") < F.col("b")))
               .groupBy("policyid", "year").agg(F.count(F.lit(1)).alias("claims")))
    exposed = pieces.groupBy("policyid", "year").agg(F.sum(F.col("b") - F.col("a")).alias("micros"))
    rows = exposed.join(counted, ["policyid", "year"], "left").join(products, "policyid", "left")
    return (rows.groupBy("product", (F.col("year") + 1).cast("int").alias("policy_year"))
            .agg(F.count(F.lit(1)).alias("policies"), (F.sum(F.col("micros").cast("decimal(20,0)")).cast("double") / YEAR_MICROS).alias("exposure_years"),
                 F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"))
            .withColumn("claim_rate", F.col("claims") / F.col("exposure_years")))


# ---------------------------------------------------------------- lapse survival


def lapse_survival_curve(coverages: DataFrame, policies: DataFrame, first: int, last: int) -> DataFrame:
    """Share of policies without a lapse by months since issue, per main cover and issue year (product-limit estimate).

    A policy is watched from its issue, or from the first month of changes if that is later, until its
    main cover changes to another state than in force, or else until the last month of changes.
    Those that leave without a lapse count among those at risk for as long as they are watched.
    """
    def number(time: str) -> Column:
        return F.year(time) * 12 + F.month(time) - 1
    main = cover_timeline(coverages.where(is_main_cover())).groupBy("policyid").agg(
        F.max(F.when(F.col("until").isNull(), F.col("crtable"))).alias("product"),
        F.min(F.when(F.col("statcode") != "IF", F.struct("datime", "statcode"))).alias("exit"))
    watched = (main.join(policies.where(F.col("issue_date").isNotNull()), "policyid")
               .select("product", F.year("issue_date").alias("issue_year"),
                       F.greatest(F.lit(month_number(first)) - number("issue_date"), F.lit(0)).alias("entry"),
                       (F.coalesce(number("exit.datime"), F.lit(month_number(last))) - number("issue_date")).alias("leaving"),
                       (F.col("exit.statcode") == "LA").alias("lapse")).where("leaving >= 0"))
    moves = F.explode(F.array(*[F.struct(F.col(at).alias("months"), F.lit(int(at == "entry")).alias("entered"), F.lit(int(at == "leaving")).alias("left"),
                                         (F.lit(at == "leaving") & F.coalesce("lapse", F.lit(False))).cast("int").alias("lapsed")) for at in ("entry", "leaving")]))
    by_month = (watched.select("product", "issue_year", moves.alias("m")).groupBy("product", "issue_year", "m.months")
                .agg(F.sum("m.entered").alias("entered"), F.sum("m.left").alias("left"), F.sum("m.lapsed").alias("lapses")))
    so_far = Window.partitionBy("product", "issue_year").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("entered").over(so_far) - F.sum("left").over(so_far) + F.col("left")
    return (by_month.withColumn("at_risk", at_risk).where(F.col("left") > 0)
            .withColumn("survival", F.product(1 - F.col("lapses") / F.col("at_risk")).over(so_far))
            .select("product", "issue_year", "months", "at_risk", "lapses", "survival"))
