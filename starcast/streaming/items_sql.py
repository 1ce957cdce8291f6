"""DuckDB SQL equivalent of the final rows and statuses produced by :mod:`starcast.streaming.items`."""

from starcast.plans.scoring_sql import SCORING_CTES

ITEM_STATUSES = f"WITH {SCORING_CTES} SELECT order_id, item_no, customer_unique_id, status FROM items"
