SELECT city, branch,
       round(sum(profit), 2)::DOUBLE AS total_profit,
       rank() OVER (PARTITION BY city ORDER BY sum(profit) DESC NULLS LAST) AS profit_rank_in_city
FROM ({{ledger_sales}})
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 4, 2 NULLS FIRST
