WITH RECURSIVE outlets AS (SELECT DISTINCT branch, city FROM sales_ledger WHERE city IS NOT NULL),
links AS (SELECT DISTINCT a.city, b.city AS other FROM outlets a JOIN outlets b USING (branch)),
reach (city, other) AS (
    SELECT city, city FROM outlets
    UNION
    SELECT reach.city, links.other FROM reach JOIN links ON links.city = reach.other
),
members AS (SELECT city, min(other) AS group_city FROM reach GROUP BY ALL),
figures AS (
    SELECT group_city, count(DISTINCT city) AS city_count, count(DISTINCT branch) AS branch_count,
           sum(revenue)::DOUBLE AS group_revenue
    FROM ({{ledger_sales}}) JOIN members USING (city)
    GROUP BY ALL
)
SELECT * FROM members JOIN figures USING (group_city)
