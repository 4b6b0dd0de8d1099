"""Schema definitions for all input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table's name and a mapping of its columns to Spark SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def bind(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the declared columns in order, without casting."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(*self.columns)


ACTIONS = Table(
    "user_visit_action",
    {
        "action_date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
)
USERS = Table(
    "user_info",
    {
        "user_id": "bigint",
        "username": "string",
        "full_name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
)
PRODUCTS = Table(
    "product_info",
    {"product_id": "bigint", "product_name": "string", "extend_info": "string"},
)
CITIES = Table(
    "city_info", {"city_id": "bigint", "city_name": "string", "area": "string"}
)
AD_LOG = Table(
    "ads_log", {"message_id": "bigint", "arrived_at": "timestamp", "raw_line": "string"}
)
PARTNER_AD_LOG = Table("partner_ads_log", AD_LOG.columns)
CLICKER_REVIEWS = Table(
    "clicker_reviews", {"review_id": "bigint", "user_id": "string", "verdict": "string"}
)
BANNED_USERS = Table("initial_blacklist", {"user_id": "string"})
BLACKLIST_EDITS = Table(
    "blacklist_edits",
    {
        "edit_id": "bigint",
        "edited_at": "timestamp",
        "user_id": "string",
        "edit_kind": "string",
    },
)
STORE_SNAPSHOT = Table(
    "store_snapshot",
    {"store_key": "string", "store_field": "string", "store_value": "string"},
)
REPORT_CONDITIONS = Table(
    "report_conditions", {"condition_id": "bigint", "params_json": "string"}
)

WAREHOUSE_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)
