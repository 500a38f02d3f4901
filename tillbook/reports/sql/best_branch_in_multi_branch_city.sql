WITH outlets AS (
    SELECT city, branch, sum(profit) AS profit
    FROM ({{ledger_sales}})
    WHERE branch IS NOT NULL AND city IS NOT NULL AND profit_margin IS NOT NULL
    GROUP BY ALL
),
cities AS (
    SELECT city, list(profit ORDER BY profit DESC) AS profits, sum(profit) AS city_profit
    FROM outlets
    GROUP BY ALL
)
SELECT city, branch, len(profits) AS branch_count, profit::DOUBLE AS total_profit,
       (profit - profits[2])::DOUBLE AS lead_over_next, city_profit::DOUBLE AS city_profit
FROM outlets JOIN cities USING (city)
WHERE len(profits) >= 2 AND profit = profits[1]
