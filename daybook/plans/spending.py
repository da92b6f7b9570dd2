"""Spending from bank exports: typed load, merchant and category roll-ups.

Pattern matches are case-sensitive and categories are grouped as stored, as
the exports present them; income categories are excluded case-insensitively.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.functions import parse_mdy_date
from daybook.sources.sinks import sink_append, write_quarantine
from daybook.session import run_folder
from daybook.tables import read_table

# Categories that are income, not spending (compared in lower case).
INCOME_CATEGORIES = ("credit", "paycheck", "deposit")
# Everyday categories tracked on the budget view, plus anything food-like.
BUDGET_CATEGORIES = ("shopping", "restaurants", "groceries", "coffee shops", "clothing")
TRANSACTION_COLUMNS = ["user_id", "date", "description", "original_description", "amount",
                       "transaction_type", "category", "account_name", "labels", "notes"]


def _since(value: str):
    return F.lit(dt.date.fromisoformat(value))


def typed_transactions(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_mdy_date("date"))


def not_income(category="category"):
    """True when the category is not income; a null category is not kept."""
    return ~F.lower(F.col(category)).isin(list(INCOME_CATEGORIES))


def merchant_months(txns: DataFrame, pattern: str = "%WHOLE%", since: str = "2023-10-01") -> DataFrame:
    """Spend per user and unpadded 'M/yyyy' month at one merchant pattern; largest first."""
    t = typed_transactions(txns)
    kept = t.filter(not_income() & F.col("description").like(pattern) & (F.col("date") >= _since(since)))
    month = F.concat(F.month("date").cast("string"), F.lit("/"), F.year("date").cast("string"))
    return (kept.groupBy("user_id", month.alias("monthyear"))
            .agg(F.sum("amount").alias("total")).orderBy(F.col("total").desc()))


def category_averages(txns: DataFrame, categories=BUDGET_CATEGORIES, pattern: str = "%food%",
                      since: str = "2023-08-01", months: int = 6) -> DataFrame:
    """Monthly average per listed or food-like category; smallest first."""
    t = typed_transactions(txns)
    wanted = F.lower(F.col("category")).isin(list(categories)) | F.col("category").like(pattern)
    kept = t.filter(wanted & (F.col("date") >= _since(since)))
    return (kept.groupBy("user_id", "category")
            .agg((F.sum("amount").cast("double") / F.lit(float(months))).alias("monthly_avg"))
            .orderBy("monthly_avg"))


def overall_average(txns: DataFrame, since: str = "2023-08-01", months: int = 6,
                    pattern: str = "%Payment%") -> DataFrame:
    """Monthly average spend per user without income and card payments."""
    t = typed_transactions(txns)
    kept = t.filter(not_income() & ~F.col("description").like(pattern) & (F.col("date") >= _since(since)))
    return kept.groupBy("user_id").agg(
        (F.sum("amount").cast("double") / F.lit(float(months))).alias("monthly_avg"))


def month_category_totals(txns: DataFrame) -> DataFrame:
    """Debit spend and count per user, month and category over all history;
    rows repeated by overlapping exports count once."""
    debits = txns.filter(F.col("transaction_type") == "debit").dropDuplicates()
    t = typed_transactions(debits).filter(F.col("date").isNotNull())
    return (t.groupBy("user_id", F.trunc("date", "month").alias("month"), "category")
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))


def merchant_key(description) -> Column:
    """One key for all spellings of a merchant: lower case, single spaces, and no store number at the end."""
    spaced = F.regexp_replace(F.lower(description), r"\s+", " ")
    return F.regexp_replace(F.trim(spaced), r" ?#[0-9]+\z", "")


def merchant_month_totals(txns: DataFrame) -> DataFrame:
    """Debit spend and count per user, month and merchant; repeated rows count once, rows without a readable date not at all."""
    t = typed_transactions(txns.where("transaction_type = 'debit'").distinct()).where("date is not null")
    return (t.groupBy("user_id", F.trunc("date", "month").alias("month"), merchant_key("description").alias("merchant"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total"), F.count("*").alias("n")))


def month_over_month(totals: DataFrame) -> DataFrame:
    """Each month's total next to the previous month with data for the same
    user and category, and the change between them."""
    from pyspark.sql import Window
    w = Window.partitionBy("user_id", "category").orderBy("month")
    return (totals.select("user_id", "category", "month", "total")
            .withColumn("previous_month", F.lag("month").over(w))
            .withColumn("previous_total", F.lag("total").over(w))
            .withColumn("change", F.col("total") - F.col("previous_total")))


def spend_month_over_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly debit spend per category against the previous month with data."""
    return month_over_month(month_category_totals(_txns(spark, tables)))


BANK_EXPORT_COLUMNS = ["user_id", "date", "description", "original_description", "amount",
                       "transaction_type", "category", "account_name", "labels", "notes"]


def read_bank_export(spark: SparkSession, path: str) -> DataFrame:
    """Bank export CSV files (headed, every column read as text, no inference
    pass) as typed transactions; rows whose date does not parse are left out."""
    from daybook.sources.files import scan_csv
    schema = ", ".join(f"`{c}` string" for c in BANK_EXPORT_COLUMNS)
    raw = scan_csv(spark, path, schema)
    typed = raw.select(
        F.col("user_id").try_cast("bigint").alias("user_id"), parse_mdy_date("date").alias("date"),
        "description", "original_description", F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        "transaction_type", "category", "account_name", "labels", "notes")
    return typed.filter(F.col("date").isNotNull())


# Jobs over a folder of tables -------------------------------------------

def _txns(spark, tables):
    return read_table(spark, tables, "bank_transactions")


def bank_transactions_load(spark: SparkSession, tables: str, target: str | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """Parse dates leniently, quarantine rows whose date does not parse, write
    the typed table and read it back."""
    run = run_folder(spark, "transactions")
    target = target or f"{run}/typed"
    quarantine = quarantine or f"{run}/quarantine"
    raw = _txns(spark, tables)
    parsed = raw.withColumn("parsed", parse_mdy_date("date"))
    write_quarantine(parsed, F.col("parsed").isNull(), quarantine, drop=["parsed"])
    good = parsed.filter(F.col("parsed").isNotNull()).withColumn("date", F.col("parsed"))
    # Both passes read the export; at scale, persist ``parsed`` to the shared
    # folder first when the export is expensive to re-read.
    sink_append(good.select(*TRANSACTION_COLUMNS), target)
    return spark.read.parquet(target)


def merchant_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly spend at the grocery merchant since October 2023."""
    return merchant_months(_txns(spark, tables))


def category_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Six-month average per budget or food-like category."""
    return category_averages(_txns(spark, tables))


def overall_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Six-month average of all spending."""
    return overall_average(_txns(spark, tables))


def merchant_normalization(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly spend per user and merchant, however the bank spells the merchant."""
    return merchant_month_totals(read_table(spark, tables, "bank_transactions"))


def spend_by_month_category(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly debit totals per user and category."""
    return month_category_totals(_txns(spark, tables))


# DuckDB statements over the raw tables, used to test the jobs above.

_DATE = ("CASE WHEN regexp_matches(trim(date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
         "THEN try_strptime(trim(date), '%m/%d/%Y')::DATE END")
_NOT_INCOME = "lower(category) NOT IN ('credit', 'paycheck', 'deposit')"

TYPED_TRANSACTIONS_SQL = f"""
SELECT user_id, {_DATE} AS date, description, original_description, amount, transaction_type,
       category, account_name, labels, notes
FROM bank_transactions WHERE {_DATE} IS NOT NULL
"""

MERCHANT_MONTHS_SQL = f"""
SELECT user_id, month(d) || '/' || year(d) AS monthyear, SUM(amount) AS total FROM (
  SELECT *, {_DATE} AS d FROM bank_transactions)
WHERE {_NOT_INCOME} AND description LIKE '%WHOLE%' AND d >= DATE '2023-10-01'
GROUP BY 1, 2
"""

CATEGORY_AVERAGES_SQL = f"""
SELECT user_id, category, CAST(SUM(amount) AS DOUBLE) / 6 AS monthly_avg FROM (
  SELECT *, {_DATE} AS d FROM bank_transactions)
WHERE (lower(category) IN ('shopping', 'restaurants', 'groceries', 'coffee shops', 'clothing')
       OR category LIKE '%food%') AND d >= DATE '2023-08-01'
GROUP BY 1, 2
"""

OVERALL_AVERAGE_SQL = f"""
SELECT user_id, CAST(SUM(amount) AS DOUBLE) / 6 AS monthly_avg FROM (
  SELECT *, {_DATE} AS d FROM bank_transactions)
WHERE {_NOT_INCOME} AND description NOT LIKE '%Payment%' AND d >= DATE '2023-08-01'
GROUP BY 1
"""

MONTH_CATEGORY_TOTALS_SQL = f"""
SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, category, SUM(amount) AS total, COUNT(*) AS n
FROM (SELECT *, {_DATE} AS d FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'debit'))
WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

MONTH_OVER_MONTH_SQL = f"""
SELECT user_id, category, month, total,
       lag(month) OVER w AS previous_month, lag(total) OVER w AS previous_total,
       total - lag(total) OVER w AS change
FROM ({MONTH_CATEGORY_TOTALS_SQL}) t
WINDOW w AS (PARTITION BY user_id, category ORDER BY month)
"""

MERCHANT_TOTALS_SQL = r"""
WITH t AS (SELECT *, try_strptime(trim(date), '%m/%d/%Y') AS day,
                  trim(regexp_replace(lower(description), '\s+', ' ', 'g')) AS name
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'debit'))
SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month, regexp_replace(name, ' ?#[0-9]+$', '') AS merchant,
       SUM(amount) AS total, COUNT(*) AS n
FROM t WHERE day IS NOT NULL GROUP BY ALL
"""
