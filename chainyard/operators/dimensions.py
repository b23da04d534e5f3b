"""The six dimension loads, each validated before it can be written.

Every loader keeps text unchanged (no trimming, case or Unicode change),
casts numbers to the declared decimal type rounding half away from zero, and
fails the query on a NULL or repeated key or text longer than its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.functions.guards import fail_when, require_key, require_max_length


def _finish(df: DataFrame, name: str) -> DataFrame:
    layout = S.DIMENSIONS[name]
    df = df.select(*[F.col(c).cast(t).alias(c) for c, t, _ in layout])
    df = require_max_length(df, {c: n for c, _, n in layout if n is not None}, name)
    return require_key(df, [S.DIMENSION_KEYS[name]], name)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Suppliers keyed by their raw id; scores rounded to two places."""
    return _finish(suppliers.withColumnRenamed("id", "supplier_id"), "dim_suppliers")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customers with all twelve text columns exactly as delivered."""
    return _finish(customers, "dim_customers")


def dim_parts(parts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Parts with reorder point and safety stock from inventory, 0 when missing.

    Inventory rows match on the exact item id; rows for products or unknown
    ids add nothing, and ``qty_on_hand`` and ``valid_supplier_ids`` are unused.
    """
    stock = inventory.select(
        F.col("item_id").alias("part_id"), "reorder_point", "safety_stock"
    )
    joined = parts.drop("valid_supplier_ids").join(stock, "part_id", "left")
    joined = joined.withColumns(
        {
            "reorder_point": F.coalesce(F.col("reorder_point"), F.lit(0)),
            "safety_stock": F.coalesce(F.col("safety_stock"), F.lit(0)),
        }
    )
    return _finish(joined, "dim_parts")


def dim_facilities(facilities: DataFrame) -> DataFrame:
    return _finish(facilities, "dim_facilities")


def dim_products(products: DataFrame) -> DataFrame:
    """Products; ``key_features`` is kept whole, however long."""
    return _finish(products, "dim_products")


def dim_routes(routes: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inbound and outbound route lists stacked into one table.

    ``direction`` is the name of the list a route came from, replacing any
    raw value. Rows of other lists are ignored. Non-NULL origin and
    destination facilities must be known facilities.
    """
    stacked = routes.filter(F.col("list_name").isin("inbound", "outbound")).withColumn(
        "direction", F.col("list_name")
    )
    dims = _finish(stacked, "dim_routes")
    known = facilities.select(F.col("facility_id").alias("_facility")).distinct()
    for end in ("origin_facility_id", "destination_facility_id"):
        flagged = dims.join(
            known.withColumnRenamed("_facility", f"_{end}_known").withColumn(f"_{end}_hit", F.lit(True)),
            dims[end] == F.col(f"_{end}_known"),
            "left",
        )
        dims = fail_when(
            flagged,
            F.col(end).isNotNull() & F.col(f"_{end}_hit").isNull(),
            F.concat(F.lit(f"dim_routes: unknown {end} "), F.col(end)),
        ).drop(f"_{end}_known", f"_{end}_hit")
    return dims
