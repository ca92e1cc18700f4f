"""Flatten the nested orders and catalog of the procurement service line."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import format_iso_timestamp
from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.functions.json_text import first_entry
from tallyhouse.functions.parsing import TIME
from tallyhouse.functions.text import strip_whitespace, null_if_nan
from tallyhouse.operators.shaping import (
    nullify_sentinels,
    fill_missing_times,
    nested_to_json,
)
from tallyhouse.sources.schemas import ORDER_PRODUCTS

# Default for missing timestamps when a consumer does not accept nulls.
DEFAULT_TIME = datetime(2020, 1, 1)

LINE_KEY = ("order_id", "cart_product_id", "catalog_id")

# Titles have the format 'Name (detail)'.
TITLE_BEFORE_BRACKET = "substring_index(title, '(', 1)"
_BRACKETED_TEXT_PATTERN = r"(?d)\((.*?)\)"

# Units have the format {'kg': 25}.
UNIT_KEY, UNIT_VALUE = first_entry(f"""replace(unit, {literal("'")}, '"')""")


def posexplode_outer_exprs(
    array_col: str, position_col: str, element_col: str
) -> tuple[str, str]:
    """Return SQL expressions for ``posexplode_outer`` over ``array_col`` and the 1-based element position.

    A null or empty array produces one null element at position 0.
    """
    return (
        f"posexplode_outer({array_col}) AS ({position_col}, {element_col})",
        f"coalesce({position_col} + 1, 0)",
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item with the order columns. Orders without lines keep one row.

    Contact details and the product's slug and images are dropped.
    """
    explode_lines_expr, line_no = posexplode_outer_exprs(
        "products", "line_index", "line"
    )
    order_columns = [
        "quantity AS total_quantity" if name == "quantity" else identifier(name)
        for name in orders.columns
        if name not in ("products", "address", "phone_numbers")
    ]
    line_columns = named(
        line_no=line_no,
        cart_product_id="line.cart_product_id",
        product_id="line.product_id",
        quantity="line.quantity",
        unit="line.unit",
        catalog_id="line.product.product_id",
        title="line.product.title",
        brand="line.product.brand",
        category_id="line.product.category_id",
        actual_price="line.product.actual_price",
        discount_price="line.product.discount_price",
    )
    exploded_df = orders.selectExpr(*order_columns, explode_lines_expr)
    return exploded_df.select("*", *line_columns).drop("line_index", "line")


def flat_receipts(orders: DataFrame) -> DataFrame:
    """Flatten orders by replacing sentinel values with null and serialising nested columns to JSON."""
    return nested_to_json(nullify_sentinels(orders, keep=["order_id"]))


def nest_receipt_lines(receipts_df: DataFrame) -> DataFrame:
    """Parse the ``products`` JSON of flattened receipts back into an array of line items."""
    (products_col,) = named(products=f"from_json(products, {literal(ORDER_PRODUCTS)})")
    return receipts_df.withColumn("products", products_col)


def format_timestamps_as_iso(df: DataFrame) -> DataFrame:
    """Format all timestamp columns as ISO 8601 strings for systems that only accept text."""
    return df.select(
        *named(
            **{
                c: format_iso_timestamp(c) if dtype == TIME else c
                for c, dtype in df.dtypes
            }
        )
    )


def standardise_catalog(
    products_df: DataFrame, default_time: datetime | None = DEFAULT_TIME
) -> DataFrame:
    """Return one row per product with its parsed title and unit, first special price and first image."""
    derived_columns = named(
        product_name=strip_whitespace(TITLE_BEFORE_BRACKET),
        product_detail=f"get(regexp_extract_all(title, r'{_BRACKETED_TEXT_PATTERN}', 1), 0)",
        unit_key=UNIT_KEY,
        unit_value=UNIT_VALUE,
        special_customer_id="get(special_prices, 0).customer_id",
        special_price=null_if_nan("get(special_prices, 0).price"),
        image_id="get(images, 0).image_id",
        image_url="get(images, 0).url",
    )
    standardised_df = products_df.select("*", *derived_columns).drop(
        "special_prices", "images"
    )
    return fill_missing_times(standardised_df, default_time)


def explode_catalog_variants(products_df: DataFrame) -> DataFrame:
    """Explode each product into one row per combination of its special prices and images."""
    explode_prices_expr, price_no = posexplode_outer_exprs(
        "special_prices", "price_index", "special"
    )
    explode_images_expr, image_no = posexplode_outer_exprs(
        "images", "image_index", "image"
    )
    name_expr = f"{strip_whitespace(TITLE_BEFORE_BRACKET)} AS product_name"
    variants_df = products_df.selectExpr(
        "product_id", name_expr, "images", explode_prices_expr
    ).selectExpr("*", explode_images_expr)
    return variants_df.select(
        "product_id",
        *named(price_no=price_no, image_no=image_no),
        "product_name",
        *named(
            special_customer_id="special.customer_id",
            special_price=null_if_nan("special.price"),
            image_id="image.image_id",
            image_url="image.url",
        ),
    )
