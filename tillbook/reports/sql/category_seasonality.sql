WITH span AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM sales_ledger
),
observed AS (SELECT month(first_day) AS month_of_year, count(*) AS months FROM span GROUP BY ALL),
each_month AS (
    SELECT *, unnest(range(1, 13)) AS month_of_year FROM sales_ledger WHERE sale_date IS NOT NULL
)
SELECT category, month_of_year::INTEGER AS month_of_year, months AS months_observed,
       sum(if(month(sale_date) = month_of_year, quantity, 0)) / months AS avg_units,
       if(sum(quantity) > 0, avg_units / (sum(quantity) / (SELECT count(*) FROM span)), NULL)
           AS seasonal_index
FROM each_month JOIN observed USING (month_of_year)
GROUP BY 1, 2, 3
