-- The branch report over a ledger in which every name has its most frequent spelling.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY branch) AS branch_rows,
           count(*) OVER (PARTITION BY city) AS city_rows
    FROM sales_ledger
)
FROM (
    WITH sales_ledger AS (
        SELECT * REPLACE (
            first(branch) OVER (PARTITION BY lower(strip_accents(branch))
                                ORDER BY branch_rows DESC, branch) AS branch,
            first(city) OVER (PARTITION BY lower(strip_accents(city))
                              ORDER BY city_rows DESC, city) AS city)
        FROM counted
    )
    {{branch_performance}}
)
