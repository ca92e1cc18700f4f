"""Dimension tables for customers, products, branches and discounts."""

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import TOTAL_TYPE
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.expressions import literal, named, is_in
from tallyhouse.functions.text import full_name, null_if_blank
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.registry import MARKETPLACE, PROCUREMENT

# Fall back to the owner's full name when the business name is null or blank.
RESTAURANT_NAME = f"coalesce({null_if_blank('business_name')}, {full_name('first_name', 'last_name')})"

# Brand values that the catalog uses for unbranded goods.
PLACEHOLDER_BRANDS = ("Generic", "Market")


def unified_customers(restaurants: DataFrame, buyers: DataFrame) -> DataFrame:
    """Union the customers of both service lines, each with a display name."""
    marketplace_columns = named(
        service_line=literal(MARKETPLACE),
        customer_id="customer_id",
        customer_name=RESTAURANT_NAME,
        email="email",
        phone_number="phone_number",
        business_type="business_type",
        active="CAST(is_active AS STRING)",
        created_date=day_of("created_at"),
    )
    procurement_columns = named(
        service_line=literal(PROCUREMENT),
        customer_id="customer_id",
        customer_name="business_name",
        active="CAST(is_verified AS STRING)",
    )
    return union_by_name(
        restaurants.select(*marketplace_columns), buyers.select(*procurement_columns)
    )


def marketplace_customers(restaurants: DataFrame) -> DataFrame:
    """Build the marketplace customer (restaurant) dimension."""
    return restaurants.select(
        "customer_id",
        "business_name",
        "is_active",
        "business_type",
        "created_at",
        "updated_at",
    )


def procurement_customers(buyers: DataFrame) -> DataFrame:
    """Build the procurement customer (buyer) dimension."""
    return buyers.select("customer_id", "business_name")


def procurement_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products with a matching category, adding brand and unit to branded products' labels."""
    category_names_df = categories.select("category_id", "category_name")
    joined_df = products.join(category_names_df, "category_id")
    is_branded = f"NOT {is_in('brand', PLACEHOLDER_BRANDS)}"
    label_expr = f"IF({is_branded}, concat(product_name, ' (', brand, ' ', unit_key, ')'), product_name)"
    return joined_df.select(
        "product_id",
        "product_name",
        *named(brand=f"IF({is_branded}, brand, NULL)"),
        "category_id",
        "category_name",
        "unit_key",
        "unit_value",
        *named(product_label=label_expr),
    )


def marketplace_products(dishes: DataFrame) -> DataFrame:
    """Build the marketplace product (dish) dimension with price, restaurant and branch."""
    return dishes.select(
        "product_id",
        "product_name",
        "description",
        "customer_id",
        "branch_id",
        "unit_price",
        "is_active",
        "created_at",
        "updated_at",
    )


def branches(vault_branches: DataFrame) -> DataFrame:
    """Build the restaurant branch dimension with location and status."""
    return vault_branches.select(
        "branch_id",
        "branch_name",
        "address",
        "state",
        "lga",
        "latitude",
        "longitude",
        "is_headquarters",
        "is_active",
        "created_at",
        "updated_at",
    )


def discounts(vault_discounts: DataFrame) -> DataFrame:
    """Build the discount dimension with total redeemed value and a date range like 'Mar 5 - Apr 12'."""
    start_expr, end_expr = (
        f"date_format({day_of(column)}, 'MMM d')" for column in ("start_at", "end_at")
    )
    return vault_discounts.select(
        "discount_id",
        "title",
        "discount_type",
        "target",
        "channel",
        "category",
        "discount_value",
        "usage_limit",
        "usage_count",
        "start_at",
        "end_at",
        "updated_at",
        *named(
            total_discount_value=f"try_cast(discount_value * usage_count AS {TOTAL_TYPE})",
            date_range=f"concat({start_expr}, ' - ', {end_expr})",
        ),
    )
