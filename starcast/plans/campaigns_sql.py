"""DuckDB reference queries for the jobs in :mod:`starcast.plans.campaigns` that do not use a model."""

from starcast.plans.scoring_sql import SCORING_CTES

RULE_CAMPAIGN_AUDIENCE = f"""
    WITH {SCORING_CTES}
    SELECT customer_unique_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
           avg(least(1, greatest(0, (mean_by_customer - 1) / 4))) AS probability
    FROM unreviewed WHERE status = 'ready' GROUP BY customer_unique_id HAVING probability >= 0.5"""

EXACT_CAMPAIGN_REACH = """
    SELECT customer_state, count(*) AS n_orders, count(DISTINCT customer_unique_id) AS n_people
    FROM shop_orders JOIN shop_customers USING (customer_id) ANTI JOIN shop_reviews USING (order_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_state"""
