SELECT units.category, total_units_sold, profit_margin_pct,
       rank() OVER (ORDER BY total_units_sold DESC) AS units_rank,
       if(profit_margin_pct IS NULL, NULL,
          rank() OVER (ORDER BY profit_margin_pct DESC NULLS LAST)) AS margin_rank,
       units_rank - margin_rank AS rank_gap
FROM ({{top_selling_products}}) units
JOIN ({{category_profitability}}) margins ON units.category IS NOT DISTINCT FROM margins.category
