"""Action type classification. There is no type column, so it is inferred from populated fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty

# Sentinel that the tracker writes to the click columns of non-click actions.
NO_CLICK = -1

SEARCH = "search"
CLICK = "click"
ORDER = "order"
PAY = "pay"
OTHER = "other"

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def is_category_click() -> Column:
    """Return whether the action is a category click, including banner clicks (category 0)."""
    category_id = F.col("click_category_id")
    return category_id.isNotNull() & (category_id != NO_CLICK)


def is_product_click() -> Column:
    """Return whether the action is a product click, excluding banner clicks (product 0)."""
    product_id = F.col("click_product_id")
    return product_id.isNotNull() & (product_id > 0)


def action_kind() -> Column:
    """Classify the action as click, order, pay, search or other, in that order of precedence."""
    return (
        F.when(is_category_click(), CLICK)
        .when(is_non_empty("order_category_ids"), ORDER)
        .when(is_non_empty("pay_category_ids"), PAY)
        .when(is_non_empty("search_keyword"), SEARCH)
        .otherwise(OTHER)
    )


def is_order() -> Column:
    """Return whether the action is an order, in a form that supports predicate pushdown."""
    return ~is_category_click() & is_non_empty("order_category_ids")


def count_by_kind(*kinds: str) -> list[Column]:
    """Return one count aggregate per given action kind, aliased as `<kind>_count`."""
    kind_col = action_kind()
    return [F.count_if(kind_col == kind).alias(f"{kind}_count") for kind in kinds]
