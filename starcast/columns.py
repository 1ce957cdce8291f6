"""Column names shared across pipeline stages, from the source tables to the model input."""

CUSTOMER = "customer_unique_id"
STATE = "customer_state"
SCORE = "review_score"
LABEL = "positive"

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

DATE_STRING_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_estimated_delivery_date",
)
TIMESTAMP_COLUMNS = ("approved_at", "carrier_at", "estimated_at")
DURATION_COLUMNS = (
    "days_pay_delivery",
    "days_expec_del_vs_actual_del",
    "days_pay_expect",
)

FACT_COLUMNS = (
    CUSTOMER,
    "customer_city",
    STATE,
    "product_photos_qty",
    "order_id",
    *DATE_STRING_COLUMNS,
    SCORE,
    "seller_id",
    "price",
    "product_category_name",
    "product_id",
)
CLEAN_COLUMNS = (
    *(name for name in FACT_COLUMNS if name not in ("order_id", *DATE_STRING_COLUMNS)),
    *DURATION_COLUMNS,
)
COHORT_COLUMNS = (*CLEAN_COLUMNS, LABEL)

ORDER_FEATURES = ("product_photos_qty", "price", *DURATION_COLUMNS)
MEAN_FEATURES = ("mean_by_customer", "mean_by_state")
FEATURES = (*ORDER_FEATURES, *MEAN_FEATURES)
