"""Run ad hoc SQL against the sales data."""

import re

from pyspark.sql import DataFrame

from tillbook.functions.parsing import hour_sql

PAYMENT_TRENDS_BY_MONTH = """
    SELECT date_format(first_day, 'yyyy-MM') AS sales_month,
           payment_method,
           count(*) AS transaction_count,
           round(sum(total_revenue), 2) AS total_revenue,
           round(sum(profit), 2) AS total_profit
    FROM (SELECT *, trunc(sale_date, 'month') AS first_day FROM sales)
    GROUP BY first_day, payment_method;
"""

SALES_BY_WEEKDAY_AND_HOUR = """
    SELECT date_format(sale_date, 'EEEE') AS day_of_week,
           sale_hour,
           sum(transactions) AS transaction_count,
           sum(revenue) AS total_revenue
    FROM (SELECT sale_date, sale_hour, count(*) AS transactions, sum(total_revenue) AS revenue
          FROM (SELECT *, hour_of(sale_time) AS sale_hour FROM sales)
          GROUP BY sale_date, sale_hour)
    GROUP BY day_of_week, sale_hour;
"""

# Match quoted text and comments first so that semicolons inside them are preserved.
_SEMICOLON = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/)"""
    r"|;(?=(?:[\s;]|--[^\n]*|/\*.*?\*/)*+\Z)",
    re.DOTALL,
)
_LEADING_COMMENTS = re.compile(r"\A(?:\s|--[^\n]*|/\*.*?\*/)*+", re.DOTALL)
_METADATA_STATEMENT = re.compile(r"(?:describe|desc|explain|show)\b", re.IGNORECASE)


def run_sql(sales_df: DataFrame, statement: str) -> DataFrame:
    """Run a read-only SQL statement with ``sales_df`` registered as the temp view ``sales``.

    Queries are wrapped in parentheses, where Spark accepts only a query, so statements that modify
    data fail to parse instead of running. Any statement may call ``hour_of(text)``, which returns
    the hour of a sale time, or null where ``hour`` would raise an error.
    """
    sales_df.createOrReplaceTempView("sales")
    sales_df.sparkSession.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hour_of(time_text string) RETURNS int "
        f"RETURN {hour_sql('time_text')}"
    )
    if _METADATA_STATEMENT.match(
        stripped_statement := _LEADING_COMMENTS.sub("", statement)
    ):
        return sales_df.sparkSession.sql(stripped_statement)
    query = _SEMICOLON.sub(r"\1", statement)
    return sales_df.sparkSession.sql(f"({query}\n)")
