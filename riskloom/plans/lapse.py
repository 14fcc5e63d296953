"""Lapse features: coverage snapshots, monthly change extracts and rider histories.

Monthly outputs are single tables partitioned by month; a backfill rewrites only
the months it runs (see :mod:`riskloom.sources.partitions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import month_key
from riskloom.operators.latest import latest_per_key
from riskloom.plans.underwriting import sorted_code_list
from riskloom.sources.partitions import month_start_literal, next_month

COVERAGE_KEY = ["policyid", "life", "coverage"]
COVERAGE_COLUMNS = ["policyid", "life", "coverage", "crtable", "statcode", "validflag", "sumins",
                    "rider_flag", "lifcnum", "datime"]

# Rider codes and the rider family each belongs to; other codes keep their own name.
RIDER_FAMILIES = {"ADD": "accident_r", "CIR": "ci_r", "HCR": "health_r", "HSR": "health_r",
                  "TLR": "term_r"}
RIDER_FAMILY_COLUMNS = ("accident_r", "ci_r", "health_r", "term_r")

# Tie order for changes of one coverage at the same instant: current record first,
# then the greater status code, then the greater sum insured.
def change_order() -> list:
    return [F.col("datime").desc(), (F.col("validflag") == "1").desc_nulls_last(),
            F.col("statcode").desc_nulls_last(), F.col("sumins").desc_nulls_last()]


def latest_coverage_state(changes: DataFrame) -> DataFrame:
    """The latest change of each coverage (by change time, not by position in the file)."""
    return latest_per_key(changes.select(*COVERAGE_COLUMNS), COVERAGE_KEY, change_order())


def coverage_snapshot_as_of(coverages: DataFrame, month: int) -> DataFrame:
    """State of every coverage at the end of ``month`` (yyyyMM), stamped ``snapshot_ym``."""
    upto = coverages.where(F.col("datime") < month_start_literal(next_month(month)))
    return latest_coverage_state(upto).withColumn("snapshot_ym", F.lit(month).cast("int"))


def client_coverage_baskets(coverages: DataFrame, clients: DataFrame | None = None) -> DataFrame:
    """Basket of cover codes each insured client holds in the newest coverage snapshot.

    The snapshot as of the newest month of change times contains every change, so it
    is the latest state of each coverage over the whole table. With ``clients`` (a column
    ``lifcnum``) only their baskets are put together.
    """
    snapshot = latest_coverage_state(coverages)
    if clients is not None:
        snapshot = snapshot.join(clients, "lifcnum", "left_semi")
    return sorted_code_list(snapshot.where(F.col("lifcnum").isNotNull()), ["lifcnum"], "crtable") \
        .select("lifcnum", "basket", F.col("n_codes").cast("bigint"))


def monthly_change_extract(coverages: DataFrame, first: int, last: int) -> DataFrame:
    """Coverage changes with change time in months ``first..last``, tagged with their month ``ym``.

    The range filter is on the raw change time, so Parquet statistics prune the scan.
    """
    lo, hi = month_start_literal(first), month_start_literal(next_month(last))
    rows = coverages.where((F.col("datime") >= lo) & (F.col("datime") < hi))
    return rows.select(*COVERAGE_COLUMNS, month_key("datime").alias("ym"))


def rider_type(crtable: str = "crtable"):
    pairs = []
    for code, family in RIDER_FAMILIES.items():
        pairs += [F.lit(code), F.lit(family)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(crtable)), F.col(crtable))


def rider_history_monthly(extract: DataFrame) -> DataFrame:
    """Per (ym, policy): flagged riders by family, total sum insured and total flagged riders.

    One aggregation over all months; the family columns are conditional sums (a pivot
    with fixed values), null when the month has no row of that family.
    """
    t = extract.withColumn("_type", rider_type())
    fams = [F.sum(F.when(F.col("_type") == fam, F.col("rider_flag"))).cast("bigint").alias(fam)
            for fam in RIDER_FAMILY_COLUMNS]
    g = t.groupBy("ym", "policyid").agg(*fams, F.coalesce(F.sum("sumins"), F.lit(0.0)).alias("sumins"))
    total = sum((F.coalesce(F.col(f), F.lit(0)) for f in RIDER_FAMILY_COLUMNS), F.lit(0))
    return g.select(F.col("ym").cast("int"), "policyid", *RIDER_FAMILY_COLUMNS, "sumins",
                    total.cast("bigint").alias("rider_flag"))


def product_info_monthly(snapshot: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Snapshot rows with the product-code alias and marketing type of each cover code."""
    codes = product_codes.select(F.col("code").alias("crtable"), F.col("alias").alias("product_code"),
                                 "component_type")
    return snapshot.join(codes, "crtable", "left").select(
        *COVERAGE_COLUMNS, "snapshot_ym", "product_code", "component_type")


def month_number(ym: int) -> int:
    """Months since year 0, for counting with yyyyMM months."""
    return ym // 100 * 12 + ym % 100 - 1


def lapse_training_panel(coverages: DataFrame, policies: DataFrame, months: list[int], horizon: int = 3) -> DataFrame:
    """Every policy in force at the end of each of ``months``: riders, cover, age, and if it has lapsed ``horizon`` months on.

    A cover's state lasts from the month of a change to that of the next. These spans are computed
    once for all months; each is then counted in the months it covers, and in those whose outcome
    it decides.
    """
    number = F.year("datime") * 12 + F.month("datime") - 1
    asked = F.array(*[F.lit(month_number(m)) for m in months])
    end = month_number(max(months)) + horizon + 1
    upto = coverages.where(F.col("datime") < month_start_literal(end // 12 * 100 + end % 12 + 1))
    changes = latest_per_key(upto.select(*COVERAGE_COLUMNS, number.alias("since")), [*COVERAGE_KEY, "since"], change_order())
    following = F.lead("since").over(Window.partitionBy(*COVERAGE_KEY).orderBy("since"))
    spans = changes.withColumn("until", F.coalesce(following, F.lit(end)))

    main = (F.col("life") == 1) & (F.col("coverage") == 1)
    now = F.filter(asked, lambda m: (m >= F.col("since")) & (m < F.col("until")))
    decided = F.filter(asked, lambda m: main & (F.col("statcode") == "LA") & (m + horizon >= F.col("since")) & (m + horizon < F.col("until")))
    counted = F.concat(F.transform(now, lambda m: F.struct(m.alias("month"), F.lit(False).alias("outcome"))),
                       F.transform(decided, lambda m: F.struct(m.alias("month"), F.lit(True).alias("outcome"))))
    rows = spans.select("policyid", "statcode", "sumins", "rider_flag", main.alias("main"), rider_type().alias("type"),
                        F.explode(counted).alias("at")).select("*", "at.*")
    state, in_force = ~F.col("outcome"), F.col("statcode") == "IF"
    families = [F.coalesce(F.sum(F.when(state & (F.col("type") == family), F.col("rider_flag"))), F.lit(0)).cast("bigint").alias(family)
                for family in RIDER_FAMILY_COLUMNS]
    held = rows.groupBy("policyid", "month").agg(
        F.max(state & F.col("main") & in_force).alias("in_force"), *families,
        F.coalesce(F.sum(F.when(state & in_force, F.col("sumins"))), F.lit(0.0)).alias("sumins"),
        F.max(F.col("outcome").cast("int")).alias("lapsed")).where("in_force")
    issued = policies.select("policyid", (F.year("issue_date") * 12 + F.month("issue_date") - 1).alias("issued"))
    ym = F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1
    return held.join(issued, "policyid", "left").select(
        ym.cast("int").alias("ym"), "policyid", *RIDER_FAMILY_COLUMNS, "sumins",
        (F.col("month") - F.col("issued")).cast("int").alias("policy_months"), "lapsed")
