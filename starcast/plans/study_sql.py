"""DuckDB reference queries over the loaded feeds for the model-independent results of :mod:`starcast.plans.study`."""

from starcast.plans.features_sql import FEATURE_CTES
from starcast.plans.scoring_sql import with_status

UNREVIEWED_LINE_STATUSES = f"""
    WITH {FEATURE_CTES},
    lines AS (SELECT DISTINCT * FROM facts ANTI JOIN shop_reviews USING (order_id) WHERE product_id IS NOT NULL)
    SELECT order_id, customer_unique_id, product_id, seller_id, price, status FROM ({with_status("lines")})"""
