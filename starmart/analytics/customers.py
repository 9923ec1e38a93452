"""Customer analytics on the sales database: demographics, RFM, cohorts and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import midnight, month_start, timestamp
from starmart.functions.money import exact_sum, zero_if_null
from starmart.functions.text import normalize_email, normalize_phone
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_running_totals
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Schema

SCORE_LEVELS = 5
SAMPLE_RESOLUTION = 1_000_000


def filter_purchases(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Keep sales with a customer, a timestamp and a positive amount, optionally before a date."""
    valid = sales.filter(
        "cust_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold > 0"
    )
    return (
        valid.filter(F.col("time_id") < timestamp(midnight(before)))
        if before
        else valid
    )


def with_sales_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``sale_rows`` and ``total_sold`` to each account (0 and null if it has no sales)."""
    totals = sales.groupBy("cust_id").agg(
        F.count("*").alias("sale_rows"), exact_sum("amount_sold").alias("total_sold")
    )
    return customers.join(totals, "cust_id", "left").fillna(0, "sale_rows")


def demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate accounts, buyers and revenue by country, gender, birth decade and income band."""
    birth_year = F.col("cust_year_of_birth")
    decade = (birth_year - F.pmod(birth_year, 10)).alias("birth_decade")
    return (
        with_sales_totals(customers, sales)
        .groupBy("country_id", "cust_gender", decade, "cust_income_level")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("sale_rows") > 0).alias("buyers"),
            F.sum("sale_rows").alias("sale_rows"),
            zero_if_null(exact_sum("total_sold")).alias("total_sold"),
        )
    )


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since last purchase, distinct purchase days and total spend."""
    day = F.to_date("time_id")
    return (
        filter_purchases(sales, before=as_of)
        .groupBy("cust_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(day)).cast("long").alias("recency_days"),
            F.count_distinct(day).alias("frequency"),
            exact_sum("amount_sold").alias("monetary"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the fraction of buyers with a strictly worse value.

    Only distinct values are ranked. This gives the minimum value for each score, at most fifteen
    thresholds in total, so buyers can be scored without a sort or a join.
    """
    buyers = materialize(rfm_measures(sales, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = buyers.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    value_counts = values.groupBy("measure", "merit").count()
    ranked = with_running_totals(
        value_counts, ["measure", "merit"], {"seen": F.col("count")}
    )
    buyer_count = F.call_function("div", F.col("seen_overall"), F.lit(len(metrics)))
    buyers_below = F.col("seen") - F.col("count") - F.col("measure") * buyer_count
    level = (
        1 + F.call_function("div", SCORE_LEVELS * buyers_below, buyer_count)
    ).alias("level")
    cutoffs = (
        ranked.groupBy("measure", level).agg(F.min("merit").alias("least")).collect()
    )

    def score(measure: int, value: Column) -> Column:
        rows = sorted(
            (row for row in cutoffs if row.measure == measure),
            key=lambda row: -row.level,
        )
        return F.coalesce(
            *(F.when(value >= row.least, row.level) for row in rows), F.lit(1)
        )

    scores = {
        name: score(index, metrics[name]).cast("long")
        for index, name in enumerate(metrics)
    }
    return buyers.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    active = F.col("active_customers")
    size = F.col("cohort_size")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    return (
        filter_purchases(sales)
        .groupBy("cust_id", month_start("time_id").alias("month"))
        .agg(F.sum("amount_sold").alias("sold"))
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("cust_id")))
        .groupBy(cohort, months_since.cast("long").alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            exact_sum("sold").alias("total_sold"),
        )
        .withColumn("cohort_size", F.max(active).over(Window.partitionBy(cohort)))
        .withColumn("retention", active / size)
        .select(cohort, "months_since", size, active, "retention", "total_sold")
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Map each account to the lowest account id connected to it by shared emails or phones.

    Each account is linked only to the lowest id for each of its contact keys. This gives the same
    connected components as linking every pair of accounts that share a key.
    """
    keys = F.array_compact(
        F.array(normalize_email("cust_email"), normalize_phone("cust_phone"))
    )
    contacts = customers.select("cust_id", F.explode(keys).alias("contact"))
    min_cust_id = F.min("cust_id").alias("first")
    contact_stats = contacts.groupBy("contact").agg(
        min_cust_id, F.count("*").alias("n")
    )
    shared_contacts = contact_stats.filter(F.col("n") > 1)
    edges = lookup_join(contacts, shared_contacts, "contact", "inner").select(
        "cust_id", "first"
    )
    clusters = connected_components(customers.select("cust_id"), edges)
    return clusters.toDF("cust_id", "master_cust_id", "cluster_size")


def write_sample(
    customers: DataFrame,
    sales: DataFrame,
    schema: Schema,
    fraction: float = 0.1,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Write a sample of accounts and all their sales for a development warehouse.

    Sampling uses a hash of the customer id and the seed, so it is deterministic and sales can be
    filtered during the scan.
    """
    bucket = F.pmod(
        F.xxhash64(F.col("cust_id").cast("long"), F.lit(seed)), SAMPLE_RESOLUTION
    )
    in_sample = bucket < fraction * SAMPLE_RESOLUTION
    accounts = schema.replace("sample_customers", customers.filter(in_sample))
    sample_sales = lookup_join(
        sales.filter(in_sample), accounts.select("cust_id"), "cust_id", "semi"
    )
    return accounts, schema.replace("sample_sales", sample_sales)
