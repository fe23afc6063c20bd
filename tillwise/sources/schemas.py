"""Schemas of the marketplace tables: columns, logical types and foreign keys."""

from typing import NamedTuple

# The columns of the nine exports, in file order. "lenght" is how the exports spell it.
RAW_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

ITEM_AMOUNT_COLUMNS = ("price", "freight_value")
PRODUCT_COUNT_COLUMNS = RAW_COLUMNS["products"][2:5]
PRODUCT_MEASURE_COLUMNS = RAW_COLUMNS["products"][5:]
ORDER_TIMESTAMP_COLUMNS = RAW_COLUMNS["orders"][3:]

# Raw columns grouped by logical type. Unlisted columns are plain strings.
COORDINATE_COLUMNS = ("geolocation_lat", "geolocation_lng")
AMOUNT_COLUMNS = (*ITEM_AMOUNT_COLUMNS, "payment_value", *PRODUCT_MEASURE_COLUMNS)
INTEGER_COLUMNS = (
    "order_item_id",
    "payment_sequential",
    "payment_installments",
    "review_score",
    *PRODUCT_COUNT_COLUMNS,
)
TIMESTAMP_COLUMNS = (
    "shipping_limit_date",
    *ORDER_TIMESTAMP_COLUMNS,
    "review_creation_date",
    "review_answer_timestamp",
)

# Tables whose first column should be a unique key.
ENTITY_TABLES = ("customers", "orders", "products", "sellers")

# Column values with special business meaning.
DELIVERED = "delivered"
UNDEFINED_PAYMENT = "not_defined"
VOUCHER = "voucher"
UNCATEGORIZED = "uncategorized"
REVIEW_SCORES = ("1", "2", "3", "4", "5")


class ForeignKey(NamedTuple):
    """A foreign key: every ``key`` value in the child table should exist in the parent table."""

    child: str
    parent: str
    key: str

    @property
    def label(self) -> str:
        return f"{self.child} -> {self.parent}"


FOREIGN_KEYS = (
    ForeignKey("order_items", "orders", "order_id"),
    ForeignKey("order_items", "products", "product_id"),
    ForeignKey("order_items", "sellers", "seller_id"),
    ForeignKey("order_payments", "orders", "order_id"),
    ForeignKey("order_reviews", "orders", "order_id"),
    ForeignKey("orders", "customers", "customer_id"),
)


def first_column(table: str) -> str:
    return RAW_COLUMNS[table][0]


def build_string_schema(table: str) -> str:
    """Return the DDL schema of a raw table, with every column typed as a string."""
    return ", ".join(f"{column} string" for column in RAW_COLUMNS[table])


SCHEMAS = {
    **{table: build_string_schema(table) for table in RAW_COLUMNS},
    "order_updates": build_string_schema("orders") + ", exported_at timestamp_ntz",
    "list_prices": "entry_id long, product_id string, valid_from timestamp_ntz, list_price string",
    "product_costs": "entry_id long, product_id string, valid_from timestamp_ntz, unit_cost string",
    "stage_files": (
        "file_name string, target_table string, arrived_at timestamp_ntz, content string"
    ),
}
