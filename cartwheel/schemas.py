"""Schema definitions for e-commerce events and the star schema built from them."""

from __future__ import annotations

from dataclasses import dataclass

# Event columns in landing order. Columns in cleaned files are matched by position.
EVENT_FIELDS = {
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELDS.items()
)
LANDED_SCHEMA = f"{EVENT_SCHEMA}, drop_no int"

# Expected header of a raw input file.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Landing rules: maximum string lengths, strings parsed as null, and the default for a missing brand.
TEXT_WIDTHS = {"event_type": 50, "brand": 20}
NULL_STRINGS = ("NULL", "null")
UNKNOWN_BRAND = "other"

# Event types recognized by the reports. Any other spelling is treated as a different type.
VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"

SESSION_KEY = ("user_id", "user_session")


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension, with its natural key and the id column that the fact table references."""

    name: str
    key: tuple[str, ...]
    id_column: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def has_generated_id(self) -> bool:
        return self.id_column not in self.key


EVENT = Dimension("event", ("event_type", "event_time"), "event_id")
PRODUCT = Dimension("product", ("product_id",), "product_id")
CATEGORY = Dimension("category", ("category_id",), "category_id")
BRAND = Dimension("brand", ("brand",), "brand_id")
USER = Dimension("user", SESSION_KEY, "user_sk")
DIMENSIONS = (EVENT, PRODUCT, CATEGORY, BRAND, USER)
GENERATED_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension.has_generated_id
)
NATURAL_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if not dimension.has_generated_id
)

FACT_TABLE = "fact_price"
FACT_COLUMNS = ("event_id", "product_id", "category_id", "brand_id", "user_sk", "price")
CALENDAR_COLUMNS = ("year", "month", "day", "day_of_week")

# The last column of every star table is `loaded_at`, the timestamp of the load that inserted the row.
STAR_SCHEMAS = {
    table: f"{columns}, loaded_at timestamp_ntz"
    for table, columns in {
        EVENT.table: "event_id bigint, event_type string, event_time timestamp_ntz, "
        "year bigint, month bigint, day bigint, day_of_week bigint",
        PRODUCT.table: "product_id bigint",
        CATEGORY.table: "category_id bigint",
        BRAND.table: "brand_id bigint, brand string",
        USER.table: "user_sk bigint, user_id bigint, user_session string",
        FACT_TABLE: "event_id bigint, product_id bigint, category_id bigint, "
        "brand_id bigint, user_sk bigint, price double",
    }.items()
}
STAR_TABLES = tuple(STAR_SCHEMAS)

# The columns that should uniquely identify a row in each star table.
GRAIN = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    FACT_TABLE: FACT_COLUMNS,
}
