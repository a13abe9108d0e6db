"""Column names shared by the jobs."""

from __future__ import annotations

# The three measures treated as costs by the cleaning rules.
COST_COLUMNS = ["product_price", "item_total", "sales"]

# Customer and product text filled with "Unknown" when missing.
FILL_TEXT_COLUMNS = ["customer_city", "customer_state", "product_description"]
FILL_VALUE = "Unknown"

# Columns appended by cleaning, in output order.
DATE_FEATURES = [
    "order_year", "order_month", "order_quarter", "order_day_of_week",
    "actual_delivery_days", "scheduled_delivery_days", "delivery_delay",
]
METRIC_FEATURES = [
    "cost_per_unit", "profit", "profit_margin_pct", "revenue_per_customer",
    "discount_amount", "cost_category", "is_late", "order_size",
]
FLAG_FEATURES = ["high_cost_flag", "high_discount_flag"]

# The cleaned table leaves out benefit_per_order, a copy of the line profit.
DROPPED_FROM_CLEANED = ["benefit_per_order"]

# The 29 fields of a landed CSV record: source header -> column name.
LANDED_HEADERS = {
    "Type": "payment_type",
    "Days for shipping (real)": "days_real",
    "Days for shipment (scheduled)": "days_scheduled",
    "Benefit per order": "benefit_per_order",
    "Sales per customer": "sales_per_customer",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery_risk",
    "Category Name": "category_name",
    "Customer City": "customer_city",
    "Customer Id": "order_customer_id",
    "Customer Segment": "customer_segment",
    "Customer State": "customer_state",
    "Department Name": "department_name",
    "Market": "market",
    "order date (DateOrders)": "order_date",
    "Order Id": "order_id",
    "Order Item Discount Rate": "discount_rate",
    "Order Item Id": "line_id",
    "Order Item Product Price": "product_price",
    "Order Item Quantity": "quantity",
    "Sales": "sales",
    "Order Item Total": "item_total",
    "Order Profit Per Order": "order_profit",
    "Order Region": "order_region",
    "Order Status": "order_status",
    "Product Card Id": "product_id",
    "Product Description": "product_description",
    "shipping date (DateOrders)": "shipping_date",
    "Shipping Mode": "shipping_mode",
}

# The raw export's 44 columns in table order, with their Spark types.
RAW_COLUMNS = [
    ("line_id", "bigint"), ("order_id", "bigint"), ("order_customer_id", "bigint"),
    ("product_id", "bigint"), ("category_id", "bigint"), ("department_id", "bigint"),
    ("payment_type", "string"), ("days_real", "int"), ("days_scheduled", "int"),
    ("benefit_per_order", "double"), ("sales_per_customer", "double"),
    ("delivery_status", "string"), ("late_delivery_risk", "int"), ("category_name", "string"),
    ("customer_city", "string"), ("customer_country", "string"), ("customer_segment", "string"),
    ("customer_state", "string"), ("customer_zipcode", "string"), ("department_name", "string"),
    ("latitude", "double"), ("longitude", "double"), ("market", "string"),
    ("order_city", "string"), ("order_country", "string"), ("order_date", "string"),
    ("order_region", "string"), ("order_state", "string"), ("order_status", "string"),
    ("order_zipcode", "string"), ("discount", "double"), ("discount_rate", "double"),
    ("product_price", "double"), ("profit_ratio", "double"), ("quantity", "int"),
    ("sales", "double"), ("item_total", "double"), ("order_profit", "double"),
    ("product_name", "string"), ("product_description", "string"), ("product_status", "int"),
    ("shipping_date", "string"), ("shipping_mode", "string"), ("exported_at", "timestamp_ntz"),
]
