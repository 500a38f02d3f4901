SELECT category,
       round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(profit), 2)::DOUBLE AS total_profit,
       round(sum(profit) * 100000000 / nullif(sum(revenue) * 10000, 0)) / 100 AS profit_margin_pct
FROM ({{ledger_sales}})
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST
