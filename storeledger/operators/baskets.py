"""Basket requests as request lines, and per-line lookups against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.baskets import parse_baskets
from storeledger.operators.runtime import bounded_broadcast


def explode_baskets(requests: DataFrame, keep=()) -> DataFrame:
    """One row per request and basket line, or one error row per unreadable basket.

    Columns: ``request_id, line_no, product_id, quantity, error`` plus any
    request columns named in ``keep``. Error rows have null line fields.
    """
    parsed = parse_baskets(requests.select("request_id", "basket", *keep))
    return parsed.select(
        "request_id",
        *keep,
        F.explode_outer("basket_lines").alias("_line"),
        F.col("basket_error").alias("error"),
    ).select(
        "request_id",
        F.col("_line.line_no").alias("line_no"),
        F.col("_line.product_id").alias("product_id"),
        F.col("_line.quantity").alias("quantity"),
        "error",
        *keep,
    )


def valid_lines(requests: DataFrame) -> DataFrame:
    """The readable basket lines only.

    The filter is on the exploded line, which the optimizer cannot move below
    the explode; a filter on the parsed array would be pushed down and
    evaluated by parsing each basket a second time.
    """
    return lines_of(parse_baskets(requests.select("request_id", "basket")))


def lines_of(parsed: DataFrame) -> DataFrame:
    """The readable lines of parsed baskets (see :func:`parse_baskets`)."""
    exploded = parsed.select("request_id", F.explode_outer("basket_lines").alias("_line"))
    return exploded.where(F.col("_line").isNotNull()).select(
        "request_id",
        F.col("_line.line_no").alias("line_no"),
        F.col("_line.product_id").alias("product_id"),
        F.col("_line.quantity").alias("quantity"),
    )


def _with_product(lines: DataFrame, products: DataFrame, cols) -> DataFrame:
    catalogue = bounded_broadcast(products.select("product_id", *cols))
    return lines.join(catalogue, "product_id", "left")


def stock_shortages(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines whose product is unknown or whose opening stock is below the quantity.

    Each line is judged against opening stock alone.
    """
    catalogue = products.select("product_id", "stock", F.lit(True).alias("_known"))
    joined = _with_product(valid_lines(requests), catalogue, ["stock", "_known"])
    short = F.col("_known").isNull() | F.col("stock").isNull() | (F.col("stock") < F.col("quantity"))
    return joined.where(short).select("request_id", "line_no", "product_id", "quantity", "stock")


def price_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines priced at the product's current price (null when unknown)."""
    joined = _with_product(valid_lines(requests), products, ["price"])
    return joined.select(
        "request_id",
        "line_no",
        "product_id",
        "quantity",
        "price",
        (F.col("price") * F.col("quantity")).cast("decimal(21,2)").alias("subtotal"),
    )
