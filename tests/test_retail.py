import pytest

from tests.oracle import assert_same
from weir.plans import aggregates as agg
from weir.plans import best_customers as best
from weir.plans import joins, scalar, sets

CASES = {
    "compound_filter_sales": (joins.compound_filter_sales, joins.STORE_SALES_IN_BANDS_SQL),
    "brand_revenue_star_join": (joins.brand_revenue_star_join, joins.NOVEMBER_MUSIC_BRAND_REVENUE_SQL),
    "store_catalog_repeat_buyers": (joins.store_catalog_repeat_buyers, joins.STORE_THEN_CATALOG_PAIRS_SQL),
    "item_web_sales_left_join": (joins.item_web_sales_left_join, joins.ELECTRONICS_WEB_SALES_SQL),
    "channel_overlap_full_join": (joins.channel_overlap_full_join, joins.STORE_CATALOG_PAIR_OVERLAP_SQL),
    "multi_channel_buyers_semi_join": (joins.multi_channel_buyers_semi_join, joins.STORE_AND_OTHER_CHANNEL_BUYERS_SQL),
    "store_only_buyers_anti_join": (joins.store_only_buyers_anti_join, joins.STORE_ONLY_BUYERS_SQL),
    "growing_store_customers": (joins.growing_store_customers, joins.GROWING_STORE_CUSTOMERS_SQL),
    "above_category_mean_items": (joins.above_category_mean_items, joins.PRICEY_ITEM_LINES_PER_CATEGORY_SQL),
    "multi_warehouse_orders": (joins.multi_warehouse_orders, joins.MULTI_WAREHOUSE_SHIPMENTS_SQL),
    "item_sales_all_channels": (sets.item_sales_all_channels, sets.ITEM_SALES_ALL_CHANNELS_SQL),
    "buyers_any_channel": (sets.buyers_any_channel, sets.BUYERS_IN_ANY_CHANNEL_SQL),
    "cross_channel_item_classes": (sets.cross_channel_item_classes, sets.ITEM_CLASSES_IN_ALL_CHANNELS_SQL),
    "store_only_name_dates": (sets.store_only_name_dates, sets.STORE_ONLY_NAME_DATES_SQL),
    "customer_labels": (scalar.customer_labels, scalar.CUSTOMER_DISPLAY_LABELS_SQL),
    "sales_around_date": (scalar.sales_around_date, scalar.SALES_AROUND_REFERENCE_DATE_SQL),
    "category_margin": (scalar.category_margin, scalar.CATEGORY_PROFIT_MARGIN_SQL),
    "quantity_bucket_cross_join": (agg.quantity_bucket_cross_join, agg.QUANTITY_BAND_PRICE_STATS_SQL),
    "ship_delay_buckets": (agg.ship_delay_buckets, agg.SHIP_DELAY_BANDS_SQL),
    "weekday_sales_pivot": (agg.weekday_sales_pivot, agg.WEEKDAY_STORE_REVENUE_SQL),
    "quantity_dispersion": (agg.quantity_dispersion, agg.QUANTITY_DISPERSION_SQL),
    "category_profit_rollup": (agg.category_profit_rollup, agg.CATEGORY_CLASS_PROFIT_ROLLUP_SQL),
    "channel_rollup": (agg.channel_rollup, agg.CHANNEL_CATEGORY_ROLLUP_SQL),
    "top_items_per_category": (agg.top_items_per_category, agg.TOP_ITEMS_PER_CATEGORY_SQL),
    "item_revenue_share": (agg.item_revenue_share, agg.ITEM_SHARE_OF_CLASS_REVENUE_SQL),
    "brand_month_deviation": (agg.brand_month_deviation, agg.BRAND_MONTH_DEVIATION_SQL),
    "running_item_sales": (agg.running_item_sales, agg.RUNNING_ITEM_REVENUE_SQL),
    "monthly_brand_neighbours": (agg.monthly_brand_neighbours, agg.MONTHLY_BRAND_NEIGHBOURS_SQL),
    "top_customers": (agg.top_customers, agg.TOP_STORE_CUSTOMERS_SQL),
    "frequent_item_dates": (best.frequent_item_dates, best.FREQUENT_ITEM_DATES_SQL),
    "best_customer_sales": (best.best_customer_sales, best.BEST_CUSTOMER_MONTH_TOTAL_SQL),
    "best_customer_breakdown": (best.best_customer_breakdown, best.BEST_CUSTOMER_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_retail_query_matches_sql(spark, data_dir, name, scale):
    fn, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), root, sql)
