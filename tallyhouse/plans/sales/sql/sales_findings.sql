-- The findings of the sales report, without their sentences.
WITH sales AS (SELECT *, date_trunc('month', purchase_date) AS period FROM (${star_join})),
rivals (topic, label, figure, merit, tie_break) AS (
    SELECT 'top_category', category, sum(order_total), sum(order_total)::DOUBLE, category
    FROM sales GROUP BY category
    UNION ALL
    SELECT 'top_region', region, sum(order_total), sum(order_total), region
    FROM sales GROUP BY region
    UNION ALL
    SELECT 'best_month', strftime(period, '%B %Y'), sum(order_total), sum(order_total), period::TEXT
    FROM sales GROUP BY period
    UNION ALL
    SELECT 'worst_month', strftime(period, '%B %Y'), sum(order_total), -sum(order_total),
        period::TEXT
    FROM sales GROUP BY period
    UNION ALL
    SELECT 'top_product', product_name, sum(quantity)::DECIMAL(20, 2), sum(quantity), product_name
    FROM sales GROUP BY product_name
    UNION ALL
    SELECT 'top_gender', gender, round(avg(order_total)::DECIMAL(20, 9), 2), avg(order_total),
        gender
    FROM sales GROUP BY gender)
SELECT topic, label, figure::DECIMAL(20, 2) AS value
FROM rivals
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY merit DESC, tie_break) = 1
