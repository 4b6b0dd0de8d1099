"""Area report job: the top products per area, with a breakdown of their clicks by city."""

from footfall.jobs import product_totals
from footfall.operators.products import (
    build_area_report,
    get_product_clicks,
    with_cities,
)
from footfall.sinks.keyed import KeyedStore
from footfall.sinks.results import ResultDatabase, ResultTable
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS
from footfall.sources.tables import Source

# Existing dashboards depend on this table name.
TOP_PRODUCTS = ResultTable(
    "area_product_top3_info",
    "area string, product_name string, click_count bigint, city_remark string",
)


def run(
    source: Source,
    results: ResultDatabase,
    top_n: int = 3,
    totals_store: KeyedStore | None = None,
) -> None:
    """Build and append the report from all actions, or from `totals_store` if one is given."""
    clicks = (
        product_totals.read_weighted_clicks(totals_store)
        if totals_store
        else get_product_clicks(source.read(ACTIONS))
    )
    city_clicks = with_cities(clicks, source.read(CITIES))
    results.append(
        TOP_PRODUCTS, build_area_report(city_clicks, source.read(PRODUCTS), top_n)
    )
