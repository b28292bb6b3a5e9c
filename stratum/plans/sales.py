"""The sales fact and the reports built on it.

Sales lines are the invoice lines, one per InvoiceLineID (latest edit), typed,
without lines whose Quantity or UnitPrice is present but does not parse or whose
StockItemID is missing; ``amount`` is ExtendedPrice minus TaxAmount.  Each line joins the
latest version of its invoice on InvoiceID (lines without one are dropped);
credit notes count with their negative amounts.

Every report aggregates as early as its grain allows (per item and month,
per customer and day, ...) before joining dimensions, so the shuffles after
the fact carry a few rows per key instead of every line, and hot customers or
items are reduced map-side.

Reports with an argument ``sales`` start from that table, as :func:`sales_fact` stores it.
Without it they pick and join the latest lines and invoices of the extracts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.typing import fails, parse
from stratum.operators.joins import small_side
from stratum.operators.sinks import job_table, replace_table
from stratum.operators.versions import (as_timestamp, customer_latest, distinct_versions,
                                        invoice_latest, invoice_line_latest)
from stratum.sources.extracts import read_extract

MONEY = "decimal(18,2)"


def money(c) -> F.Column:
    return c.cast(MONEY)


def sales_lines(lines: DataFrame, profit: bool = False) -> DataFrame:
    """Kept invoice lines, typed: one per InvoiceLineID, latest edit; with their profit on demand."""
    extra = ["LineProfit"] if profit else []
    latest = invoice_line_latest(lines, ["InvoiceID", "StockItemID", "Quantity", "UnitPrice", "TaxAmount", "ExtendedPrice", *extra])
    sound = latest.where(~fails(F.col("Quantity"), "int") & ~fails(F.col("UnitPrice"), MONEY))
    typed = sound.select(
        parse(F.col("InvoiceLineID"), "bigint").alias("invoice_line_id"),
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
        parse(F.col("Quantity"), "int").alias("quantity"),
        parse(F.col("UnitPrice"), MONEY).alias("unit_price"),
        parse(F.col("TaxAmount"), MONEY).alias("tax_amount"),
        parse(F.col("ExtendedPrice"), MONEY).alias("extended_price"),
        *(parse(F.col(c), MONEY).alias("profit") for c in extra),
    )
    kept = typed.where(F.col("stock_item_id").isNotNull())
    return kept.withColumn("amount", money(F.col("extended_price") - F.col("tax_amount")))


def sales_invoices(invoices: DataFrame) -> DataFrame:
    """Latest version of every invoice, with the typed columns reports use."""
    latest = invoice_latest(invoices, ["CustomerID", "BillToCustomerID", "SalespersonPersonID", "DeliveryMethodID", "InvoiceDate", "IsCreditNote", "ConfirmedDeliveryTime"])
    return latest.select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("CustomerID"), "bigint").alias("customer_id"),
        parse(F.col("BillToCustomerID"), "bigint").alias("bill_to_customer_id"),
        parse(F.col("SalespersonPersonID"), "bigint").alias("salesperson_id"),
        parse(F.col("DeliveryMethodID"), "int").alias("delivery_method_id"),
        parse(F.col("InvoiceDate"), "date").alias("invoice_date"),
        parse(F.col("IsCreditNote"), "boolean").alias("is_credit_note"),
        parse(F.col("ConfirmedDeliveryTime"), "timestamp_ntz").alias("confirmed_delivery_time"),
    )


def fact(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per kept line with its invoice's date, customer and salesperson."""
    inv = sales_invoices(invoices)
    joined = sales_lines(lines).join(inv, "invoice_id", "inner")
    return joined.select(
        "invoice_line_id", "invoice_id", "stock_item_id", "customer_id", "bill_to_customer_id",
        "salesperson_id", "invoice_date", "is_credit_note", "quantity", "unit_price", "tax_amount",
        "amount",
    )


def _fact(spark: SparkSession, source_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return stored if stored is not None else fact(read_extract(spark, source_dir, "sales_invoice_line"),
                                                  read_extract(spark, source_dir, "sales_invoice"))


def sales_fact(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Write the sales fact to ``table``, replacing it, or to a new table if none is named; return the table."""
    return replace_table(_fact(spark, source_dir), table or job_table(spark, "sales_fact"))


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("invoice_date")).withColumn("month", F.month("invoice_date"))


def item_groups(bridge: DataFrame) -> DataFrame:
    """Distinct (stock item, stock group) pairs of the bridge, typed."""
    pairs = bridge.select(
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
        parse(F.col("StockGroupID"), "bigint").alias("stock_group_id"),
    ).where(F.col("stock_item_id").isNotNull() & F.col("stock_group_id").isNotNull())
    return pairs.distinct()


def group_names(groups: DataFrame) -> DataFrame:
    """Each group's trimmed name from its row in the latest landing folder."""
    ranked = groups.select(
        parse(F.col("StockGroupID"), "bigint").alias("stock_group_id"),
        F.struct(
            parse(F.col("year"), "int").alias("y"), parse(F.col("month"), "int").alias("m"),
            F.trim(F.col("StockGroupName")).alias("name"),
        ).alias("v"),
    )
    return ranked.groupBy("stock_group_id").agg(F.max("v").alias("v")).select(
        "stock_group_id", F.col("v.name").alias("stock_group_name"))


def group_month_amounts(fact_df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sales amount and line count per stock group and invoice month.

    Lines are first reduced to one row per (item, year, month); only those
    rows meet the bridge, and an item in several groups counts in each.
    """
    per_item = _ym(fact_df).groupBy("stock_item_id", "year", "month").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("line_count"))
    pairs = small_side(item_groups(bridge))
    return per_item.join(pairs, "stock_item_id").groupBy("stock_group_id", "year", "month").agg(
        money(F.sum("amount")).alias("amount"), F.sum("line_count").cast("bigint").alias("line_count"))


def monthly_stock_group_revenue(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Sales amount and lines per stock group and invoice month, with the group's name."""
    amounts = group_month_amounts(_fact(spark, source_dir, sales),
                                  read_extract(spark, source_dir, "warehouse_stock_item_stock_group"))
    names = small_side(group_names(read_extract(spark, source_dir, "warehouse_stock_group")))
    return amounts.join(names, "stock_group_id", "left").select(
        "stock_group_id", "stock_group_name", "year", "month", "amount", "line_count")


def stock_group_month_growth(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Each group's monthly amount next to the amount of the calendar month before."""
    amounts = group_month_amounts(_fact(spark, source_dir, sales),
                                  read_extract(spark, source_dir, "warehouse_stock_item_stock_group"))
    idx = F.col("year") * 12 + F.col("month") - 1
    current = amounts.withColumn("_m", idx)
    previous = amounts.select("stock_group_id", (idx + 1).alias("_m"),
                              F.col("amount").alias("previous_amount"))
    joined = current.join(previous, ["stock_group_id", "_m"], "left")
    growth = F.when(
        F.col("previous_amount").isNotNull() & (F.col("previous_amount") != 0),
        (F.col("amount").cast("double") - F.col("previous_amount").cast("double"))
        / F.col("previous_amount").cast("double") * 100,
    )
    return joined.select("stock_group_id", "year", "month", "amount", "previous_amount",
                         growth.alias("growth_pct"))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: invoices, credit notes, sales amount and first and last invoice dates."""
    lines = sales_lines(read_extract(spark, source_dir, "sales_invoice_line"))
    per_invoice = lines.groupBy("invoice_id").agg(F.sum("amount").alias("amount"))
    inv = sales_invoices(read_extract(spark, source_dir, "sales_invoice"))
    joined = inv.join(per_invoice, "invoice_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count(F.when(F.col("is_credit_note"), F.lit(1))).alias("credit_note_count"),
        money(F.sum("amount")).alias("amount"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def customer_versions(customers: DataFrame) -> DataFrame:
    """Distinct customer versions with typed validity and category."""
    cut = customers.select("CustomerID", "ValidFrom", "ValidTo", "CustomerCategoryID")
    return distinct_versions(cut, ["CustomerID", "ValidFrom"]).select(
        parse(F.col("CustomerID"), "bigint").alias("customer_id"),
        as_timestamp("ValidFrom").alias("valid_from"),
        as_timestamp("ValidTo").alias("valid_to"),
        parse(F.col("CustomerCategoryID"), "int").alias("customer_category_id"),
    )


def category_versions(categories: DataFrame) -> DataFrame:
    cut = categories.select("CustomerCategoryID", "ValidFrom", "ValidTo", "CustomerCategoryName")
    return distinct_versions(cut, ["CustomerCategoryID", "ValidFrom"]).select(
        parse(F.col("CustomerCategoryID"), "int").alias("customer_category_id"),
        as_timestamp("ValidFrom").alias("cat_from"),
        as_timestamp("ValidTo").alias("cat_to"),
        F.trim(F.col("CustomerCategoryName")).alias("category_name"),
    )


def _valid(at, start, end) -> F.Column:
    return (F.col(start) <= at) & (F.col(end).isNull() | (at < F.col(end)))


def category_yearly_revenue(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Sales amount per customer category and year, by the category valid at the invoice date.

    The customer's version valid at the invoice date gives the category (the
    earliest version when none is valid yet); the category's version valid at
    that date gives its name.  When a category is renamed within a year, the
    name valid at the year's last sale is reported.
    """
    per_day = _fact(spark, source_dir, sales).groupBy("customer_id", "invoice_date").agg(
        F.sum("amount").alias("amount"))
    versions = customer_versions(read_extract(spark, source_dir, "sales_customer"))
    at = F.col("invoice_date").cast("timestamp_ntz")
    candidates = per_day.join(versions, "customer_id")
    chosen = candidates.groupBy("customer_id", "invoice_date").agg(
        F.first("amount").alias("amount"),
        F.max(F.when(_valid(at, "valid_from", "valid_to"),
                     F.struct("valid_from", "customer_category_id"))).alias("valid"),
        F.min(F.struct("valid_from", "customer_category_id")).alias("earliest"),
    ).select(
        "customer_id", "invoice_date", "amount",
        F.coalesce(F.col("valid.customer_category_id"), F.col("earliest.customer_category_id"))
        .alias("customer_category_id"),
    )
    cats = small_side(category_versions(read_extract(spark, source_dir, "sales_customer_category")))
    rows = chosen.groupBy("customer_category_id", F.year("invoice_date").alias("year")).agg(
        F.max("invoice_date").alias("invoice_date"),
        money(F.sum("amount")).alias("amount"),
        F.countDistinct("customer_id").alias("customer_count"),
    )
    # Names join the sums, so categories with overlapping versions cannot count a sale twice.
    cond = (rows["customer_category_id"] == cats["customer_category_id"]) & _valid(at, "cat_from", "cat_to")
    return rows.join(cats, cond, "left").groupBy(
        rows["customer_category_id"], "year", "amount", "customer_count").agg(
        F.max_by("category_name", "cat_from").alias("category_name")).select("customer_category_id", "category_name", "year", "amount", "customer_count")


def top_items_per_year(spark: SparkSession, source_dir: str, top: int = 10, sales: DataFrame | None = None) -> DataFrame:
    """The ``top`` stock items by sales amount in each invoice year (ties: smaller id first)."""
    per_item = _ym(_fact(spark, source_dir, sales)).groupBy("year", "stock_item_id").agg(
        money(F.sum("amount")).alias("amount"), F.sum("quantity").cast("bigint").alias("quantity"))
    w = Window.partitionBy("year").orderBy(F.col("amount").desc(), F.col("stock_item_id").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "stock_item_id", "amount", "quantity")


def current_categories(customers: DataFrame) -> DataFrame:
    current = customer_latest(customers, ["CustomerCategoryID"])
    return current.select(
        parse(F.col("CustomerID"), "bigint").alias("customer_id"),
        parse(F.col("CustomerCategoryID"), "int").alias("customer_category_id"),
    )


def credit_note_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of invoices that are credit notes, per current customer category and month."""
    inv = _ym(sales_invoices(read_extract(spark, source_dir, "sales_invoice")))
    per_customer = inv.groupBy("customer_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_credit_note"), F.lit(1))).alias("c"))
    cats = current_categories(read_extract(spark, source_dir, "sales_customer"))
    joined = per_customer.join(cats, "customer_id")
    out = joined.groupBy("customer_category_id", "year", "month").agg(
        F.sum("n").cast("bigint").alias("invoice_count"),
        F.sum("c").cast("bigint").alias("credit_note_count"))
    return out.withColumn("rate", F.col("credit_note_count") / F.col("invoice_count"))


def bill_to_revenue(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Sales amount per paying (bill-to) customer and year, as stated on the invoice."""
    per_invoice = _ym(_fact(spark, source_dir, sales)).groupBy(
        "invoice_id", "bill_to_customer_id", "customer_id", "year").agg(F.sum("amount").alias("amount"))
    return per_invoice.groupBy("bill_to_customer_id", "year").agg(
        money(F.sum("amount")).alias("amount"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def salesperson_monthly_rank(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Salespeople ranked by sales amount within each invoice month (ties share a rank)."""
    per_person = _ym(_fact(spark, source_dir, sales)).groupBy("salesperson_id", "year", "month").agg(
        money(F.sum("amount")).alias("amount"))
    w = Window.partitionBy("year", "month").orderBy(F.col("amount").desc())
    return per_person.withColumn("rank", F.rank().over(w)).select(
        "salesperson_id", "year", "month", "amount", "rank")


def customer_running_revenue(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Per customer and invoice day: the day's amount and the running total up to it."""
    per_day = _fact(spark, source_dir, sales).groupBy("customer_id", "invoice_date").agg(
        money(F.sum("amount")).alias("day_amount"))
    w = (Window.partitionBy("customer_id").orderBy("invoice_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.withColumn("running_amount", money(F.sum("day_amount").over(w)))


def purchase_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between a customer's consecutive invoice dates (credit notes excluded).

    Work per customer is bounded by the number of calendar days it bought on.
    """
    inv = sales_invoices(read_extract(spark, source_dir, "sales_invoice"))
    days = inv.where(~F.col("is_credit_note") & F.col("invoice_date").isNotNull()).select(
        "customer_id", "invoice_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("invoice_date")
    gaps = days.withColumn("gap", F.datediff("invoice_date", F.lag("invoice_date").over(w))).where(
        F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.avg("gap").cast("double").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def delivery_confirmation_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from invoice date (midnight) to confirmed delivery, per delivery method."""
    inv = sales_invoices(read_extract(spark, source_dir, "sales_invoice")).where(
        F.col("confirmed_delivery_time").isNotNull())
    lag = F.expr(
        "timestampdiff(MICROSECOND, cast(invoice_date as timestamp_ntz), confirmed_delivery_time)"
    ) / F.lit(3_600_000_000.0)
    return inv.withColumn("lag_hours", lag).groupBy("delivery_method_id").agg(
        F.count(F.lit(1)).alias("delivered_count"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}


def sales_rollup_cube(spark: SparkSession, source_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Sales amount over year, month and current customer category with subtotals.

    level 0 is (year, month, category), 1 the month total, 2 the year total
    and 3 the grand total; rolled-up columns are null.  Sales of customers without a
    customer row count with a null category.
    """
    per_customer = _ym(_fact(spark, source_dir, sales)).groupBy("customer_id", "year", "month").agg(
        F.sum("amount").alias("amount"))
    cats = current_categories(read_extract(spark, source_dir, "sales_customer"))
    joined = per_customer.join(cats, "customer_id", "left")
    rolled = joined.rollup("year", "month", "customer_category_id").agg(
        money(F.sum("amount")).alias("amount"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select("year", "month", "customer_category_id", level.cast("int").alias("level"), "amount")
