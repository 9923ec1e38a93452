"""Sales revenue by period and product. Sums are exact and include duplicate rows and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import MONEY_TOTAL_TYPE, exact_sum
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_running_totals

MEASURES = ("quantity_sold", "amount_sold")
TIME_LEVELS = ("all", "year", "quarter", "month")
PERIOD_COLUMNS = ("calendar_year", "calendar_quarter_number", "calendar_month_number")
# Cumulative revenue cutoffs for classes A and B, in percent.
CLASS_A_PCT, CLASS_B_PCT = 80, 95
MIN_PRICE_VARIANCE = 1e-6


def _filter_complete_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(
        "prod_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold IS NOT NULL"
    )


def _select_positive_quantity_sales(sales: DataFrame) -> DataFrame:
    return sales.filter("quantity_sold > 0").select("prod_id", "channel_id", *MEASURES)


def calendar_rollup(
    sales: DataFrame, times: DataFrame, channels: DataFrame
) -> DataFrame:
    """Roll up row counts, exact distinct buyers and revenue by month, quarter, year and all time.

    Each ``time_level`` is reported per channel class and across ``all_channels``. A distinct count
    over eight grouping sets would shuffle eight copies of the sales, so each buyer's first row in a
    period is flagged instead. The flags are additive, which allows subtotals to be computed from
    one row per month and class.
    """
    keys = [*PERIOD_COLUMNS, "channel_class"]
    depths = range(len(TIME_LEVELS))
    sales = sales.select("time_id", "channel_id", "cust_id", "amount_sold")
    dated_sales = lookup_join(
        sales, times.select("time_id", *PERIOD_COLUMNS), "time_id", "inner"
    )
    channel_classes = channels.select("channel_id", "channel_class")
    scopes = {"overall": ["cust_id"], "in_class": ["cust_id", "channel_class"]}
    first_row_counts = {
        f"{scope}_{depth}": F.count_if(F.isnotnull("cust_id") & (F.col(scope) <= depth))
        for scope in scopes
        for depth in depths
    }
    monthly = (
        lookup_join(
            dated_sales, channel_classes, "channel_id", "inner", keys_like=sales
        )
        .groupBy(*keys, "cust_id")
        .agg(F.count("*").alias("rows"), F.sum("amount_sold").alias("sold"))
        .withColumns(
            {scope: _first_purchase_time_level(cols) for scope, cols in scopes.items()}
        )
        .groupBy(keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("sold").alias("sold"),
            *(count.alias(name) for name, count in first_row_counts.items()),
        )
    )

    periods = [list(PERIOD_COLUMNS[:depth]) for depth in depths]
    groupings = periods + [[*period, "channel_class"] for period in periods]
    grouping_depth = sum(1 - F.grouping(name) for name in PERIOD_COLUMNS)
    all_channels = F.grouping("channel_class") == 1
    overall, in_class = (
        F.array(*(F.sum(f"{scope}_{d}") for d in depths)) for scope in scopes
    )
    totals = monthly.groupingSets(groupings, *keys).agg(
        F.lit(list(TIME_LEVELS))[grouping_depth].alias("time_level"),
        all_channels.alias("all_channels"),
        F.sum("rows").alias("sale_rows"),
        F.when(all_channels, overall)
        .otherwise(in_class)[grouping_depth]
        .alias("buyers"),
        exact_sum("sold").alias("total_sold"),
    )
    return totals.select(
        "time_level", "all_channels", *keys, "sale_rows", "buyers", "total_sold"
    )


def _first_purchase_time_level(partition_cols: list[str]) -> Column:
    """Return the ``TIME_LEVELS`` index of the coarsest period in which a row is its buyer's first.

    Each window partition has at most one row per month and class, regardless of purchase volume.
    """
    window = Window.partitionBy(partition_cols).orderBy(*PERIOD_COLUMNS)
    level = F.when(F.row_number().over(window) == 1, 0)
    for depth, name in enumerate(PERIOD_COLUMNS, start=1):
        level = level.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), depth)
    return level


def year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, prior-year revenue and year-over-year growth."""
    month = month_start("time_id").alias("sale_month")
    monthly = (
        _filter_complete_sales(sales)
        .groupBy("prod_id", month)
        .agg(F.sum("amount_sold").alias("sold"))
        .join(products, "prod_id")
        .groupBy("prod_category", "sale_month")
        .agg(exact_sum("sold").alias("total_sold"))
    )
    month_number = F.year("sale_month") * 12 + F.month("sale_month")
    yoy_window = (
        Window.partitionBy("prod_category").orderBy(month_number).rangeBetween(-12, -12)
    )
    total = F.col("total_sold")
    prior = F.col("prior_year_sold")
    growth = F.when(
        prior > 0, 100 * (total - prior).cast("double") / prior.cast("double")
    )
    with_prior_year = monthly.withColumn(
        "prior_year_sold", F.max(total).over(yoy_window)
    )
    return with_prior_year.withColumn("growth_pct", growth)


def running_revenue(sales: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Compute daily, year-to-date and trailing revenue for each product and day with sales.

    The windows run over daily aggregates, so best sellers do not skew the window partitions.
    Both totals are differences of the same cumulative sum, which needs only one sort.
    """
    daily = (
        _filter_complete_sales(sales)
        .groupBy("prod_id", F.to_date("time_id").alias("sale_date"))
        .agg(F.sum("amount_sold").alias("sold"))
        # Repartition ahead of the windows to keep the derived columns below out of the shuffle.
        .repartition("prod_id")
        .withColumns(
            {"day_number": F.unix_date("sale_date"), "year": F.year("sale_date")}
        )
    )
    window = Window.partitionBy("prod_id").orderBy("day_number")

    def cumulative_revenue(days_back: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_back)
        return F.zeroifnull(F.sum("sold").over(frame))

    running_totals = daily.select(
        "*",
        cumulative_revenue(0).alias("total"),
        cumulative_revenue(trailing_days).alias("before_trailing"),
        F.lag("year").over(window).eqNullSafe(F.col("year")).alias("same_year"),
    )
    total = F.col("total")
    year_start_total = F.when(~F.col("same_year"), total - F.col("sold"))
    year_to_date = total - F.last(year_start_total, ignorenulls=True).over(window)
    trailing_total = total - F.col("before_trailing")
    return running_totals.select(
        "prod_id",
        "sale_date",
        F.col("sold").cast(MONEY_TOTAL_TYPE).alias("day_sold"),
        year_to_date.cast(MONEY_TOTAL_TYPE).alias("year_to_date"),
        trailing_total.cast(MONEY_TOTAL_TYPE).alias(f"trailing_{trailing_days}_days"),
    )


def top_products_by_category(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and year, breaking ties by id.

    Spark applies the rank limit within each task before the shuffle, regardless of category size.
    """
    year = F.year("time_id").cast("long").alias("sale_year")
    yearly = _filter_complete_sales(sales).groupBy("prod_id", year)
    window = Window.partitionBy("prod_category", "sale_year")
    rank = F.row_number().over(window.orderBy(F.desc("total_sold"), "prod_id"))
    return (
        yearly.agg(exact_sum("amount_sold").alias("total_sold"))
        .join(products, "prod_id")
        .withColumn("product_rank", rank)
        .filter(F.col("product_rank") <= top_n)
        .withColumn("product_rank", F.col("product_rank").cast("long"))
        .select(
            "prod_category",
            "sale_year",
            "product_rank",
            "prod_id",
            "prod_name",
            "total_sold",
        )
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each as A, B or C.

    The class is based on the cumulative revenue share of all higher-ranked products.
    """
    total = F.col("total_sold")
    cumulative = F.col("sold")
    grand_total = F.col("sold_overall")
    per_product = sales.filter(F.col("prod_id").isNotNull()).groupBy("prod_id")
    product_totals = per_product.agg(
        exact_sum("amount_sold").alias("total_sold")
    ).filter(total > 0)
    sums = {"product_rank": F.lit(1), "sold": total}
    scaled_prior_total = (cumulative - total) * 100
    abc_class = (
        F.when(scaled_prior_total < grand_total * CLASS_A_PCT, "A")
        .when(scaled_prior_total < grand_total * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return with_running_totals(product_totals, [total.desc(), "prod_id"], sums).select(
        "prod_id",
        total,
        "product_rank",
        (cumulative.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def below_minimum_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Report sales below the minimum price and the revenue shortfall, by product and channel."""
    min_prices = products.select("prod_id", "prod_min_price").dropna()
    valid_sales = _select_positive_quantity_sales(sales).filter(
        F.col("amount_sold").isNotNull()
    )
    shortfall = F.col("quantity_sold") * F.col("prod_min_price") - F.col("amount_sold")
    return (
        lookup_join(valid_sales, min_prices, "prod_id", "inner")
        .groupBy("prod_id", "channel_id")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(shortfall > 0).alias("breach_rows"),
            F.sum(F.when(shortfall > 0, shortfall))
            .cast("decimal(38,4)")
            .alias("shortfall"),
        )
        .filter(F.col("breach_rows") > 0)
    )


def match_returns_to_purchases(sales: DataFrame) -> DataFrame:
    """Match returns per customer, product and day to the latest purchase on or before that day.

    Unmatched returns have a null ``purchase_date`` and are worth investigating. The window runs
    over daily aggregates, so partitions stay small even for a hot key such as a walk-in account.
    """
    amount = F.col("amount_sold")
    day = F.col("return_date")
    window = Window.partitionBy("cust_id", "prod_id").orderBy(day)
    return (
        _filter_complete_sales(sales)
        .filter(F.col("cust_id").isNotNull())
        .groupBy("cust_id", "prod_id", F.to_date("time_id").alias("return_date"))
        .agg(
            exact_sum(F.when(amount < 0, -amount)).alias("refunded"),
            F.max(amount).alias("most"),
        )
        .withColumn("purchase_date", F.max(F.when(F.col("most") > 0, day)).over(window))
        .filter(F.col("refunded").isNotNull())
        .withColumn("days_kept", F.datediff(day, "purchase_date").cast("long"))
        .drop("most")
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(paid / list price) per category.

    A slope of -1 means that a 1% price cut increases quantity sold by 1%. Slope and intercept are
    null when the price variance is too low to fit a line.

    Sales are first aggregated to per-product means and co-moments. The list price only shifts a
    product's mean, so it is joined to these aggregates rather than to individual sales.
    """
    quantity, amount = (F.col(name).cast("double") for name in MEASURES)
    log_price = F.log(amount / quantity)
    log_quantity = F.log(quantity)
    per_product = (
        _select_positive_quantity_sales(sales)
        .filter("amount_sold > 0")
        .groupBy("prod_id")
    )
    moments = per_product.agg(
        F.count("*").alias("rows"),
        F.avg(log_price).alias("paid"),
        F.avg(log_quantity).alias("units"),
        F.var_pop(log_price).alias("variance"),
        F.covar_pop(log_price, log_quantity).alias("covariance"),
    )

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("rows")) / F.sum("rows")

    x = F.col("paid") - F.log(F.col("prod_list_price").cast("double"))
    y = F.col("units")
    variance = mean(F.col("variance")) + mean(x * x) - mean(x) * mean(x)
    covariance = mean(F.col("covariance")) + mean(x * y) - mean(x) * mean(y)
    slope = F.when(variance >= MIN_PRICE_VARIANCE, covariance / variance)
    with_list_price = moments.join(products.filter("prod_list_price > 0"), "prod_id")
    return with_list_price.groupBy("prod_category").agg(
        F.sum("rows").alias("sale_rows"),
        slope.alias("elasticity"),
        (mean(y) - slope * mean(x)).alias("intercept"),
    )
