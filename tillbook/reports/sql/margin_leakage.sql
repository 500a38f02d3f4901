WITH kinds AS (
    SELECT category,
           CASE WHEN quantity < 0 THEN 'return'
                WHEN unit_price < 0 THEN 'refund'
                WHEN unit_price = 0 THEN 'giveaway'
                WHEN profit_margin < 0 THEN 'below_cost'
                WHEN profit_margin >= 0 THEN 'profitable'
                ELSE 'unknown_margin' END AS kind,
           count(*) AS transaction_count,
           sum(quantity)::DOUBLE AS total_units,
           sum(revenue)::DOUBLE AS total_revenue,
           sum(profit)::DOUBLE AS total_profit
    FROM ({{ledger_sales}})
    GROUP BY ALL
)
SELECT kinds.*, 100 * kinds.total_profit / nullif(earning.total_profit, 0) AS pct_of_earnings
FROM kinds
LEFT JOIN kinds AS earning
       ON earning.category IS NOT DISTINCT FROM kinds.category AND earning.kind = 'profitable'
