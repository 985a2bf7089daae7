"""Table schemas and constants for the shop's event log."""

# Placeholder for a missing brand or category (Spanish for "unknown").
UNKNOWN = "desconocido"

# The event type that the classifier predicts, and the event types that have their own count column.
PURCHASE = "purchase"
COUNTED_TYPES = ("view", "cart", PURCHASE)

# The columns of the event log, in file order.
LOG_TYPES = {
    "event_time": "timestamp",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
LOG_COLUMNS = tuple(LOG_TYPES)
LOG_HEADER = ",".join(LOG_COLUMNS)

# The one-hot encoded columns, in feature order, and the input columns of the PCA study.
CATEGORICAL_COLUMNS = ("brand", "category_code")
STUDY_COLUMNS = ("product_id", "category_id", "price")

# The key and timestamp columns of a shop's 5-minute series, and the columns of a forecast and its bounds.
SHOP_KEYS = ("shop_id",)
TIME_COLUMN = "interval_start"
FORECAST_COLUMNS = ("forecast", "lower_bound", "upper_bound")

TABLE_SCHEMAS = {
    "shop_events": "event_no bigint, "
    + ", ".join(f"{name} {dtype}" for name, dtype in LOG_TYPES.items()),
    "log_lines": "line_no bigint, file_name string, line string",
    "predict_requests": "request_id bigint, received_at timestamp, body string",
    "chunk_counts": (
        "shop_id bigint, chunk_no bigint, interval_start timestamp, "
        "n_view bigint, n_cart bigint, n_purchase bigint"
    ),
    "past_forecasts": (
        "shop_id bigint, interval_start timestamp, forecast double, lower_bound double, upper_bound double"
    ),
    "holdout_scores": "score_id bigint, run_id bigint, label int, score double",
    "feature_names": "feature_no bigint, line string",
    "svm_models": (
        "model_no bigint, price_mean double, price_scale double, gamma double, intercept double, "
        "vectors array<struct<coef double, price double, feature_nos array<bigint>, amounts array<double>>>"
    ),
    "lstm_weights": "tensor string, n_rows int, n_cols int, cells array<double>",
    "sarima_models": (
        "category_code string, ar1 double, ar2 double, ma1 double, sar1 double, sma1 double, sigma2 double"
    ),
}
