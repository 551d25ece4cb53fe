"""Declared schemas of the shop tables and the size lists of each wear type.

Every table is read with one of these schemas; nothing is inferred. Money is
``decimal(12,2)`` per row and ``decimal(18,2)`` for order totals, percentages
are ``decimal(5,2)``, and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)
PCT = T.DecimalType(5, 2)
RATING = T.DecimalType(5, 4)
TS = T.TimestampNTZType()

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _struct(
    ("id", LONG), ("name", STR), ("status", STR), ("image", STR),
    ("wear_type", STR), ("is_accessory", BOOL), ("created_at", TS),
)

SUBCATEGORIES = _struct(
    ("id", LONG), ("category_id", LONG), ("name", STR), ("status", STR), ("created_at", TS),
)

PROMOS = _struct(("code", STR), ("status", STR), ("remaining", INT), ("discount_pct", PCT))

PRODUCTS = _struct(
    ("id", LONG), ("category_id", LONG), ("subcategory_id", LONG), ("name", STR),
    ("title", STR), ("slug", STR), ("description", STR), ("price", MONEY),
    ("discount_pct", PCT), ("wear_type", STR), ("colour", STR), ("batch_id", STR),
    ("variant_name", STR), ("information", STR), ("shipping_information", STR),
    ("return_policy", STR), ("main_image", STR), ("gallery", T.ArrayType(STR, True)),
    ("best_seller", BOOL), ("overall_rating", RATING), ("created_at", TS),
)

STOCK = _struct(("product_id", LONG), ("size", STR), ("wear_type", STR), ("ord", INT), ("qty", INT))

USERS = _struct(
    ("id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("alt_phone", STR),
    ("status", STR), ("verified", BOOL), ("created_at", TS),
)

ADDRESSES = _struct(
    ("id", LONG), ("user_id", LONG), ("name", STR), ("phone", STR), ("email", STR),
    ("postcode", STR), ("full_address", STR), ("locality", STR), ("city", STR),
    ("state", STR), ("country", STR), ("address_type", STR), ("billing_same", BOOL),
    ("created_at", TS),
)

CART = _struct(
    ("id", LONG), ("user_id", LONG), ("product_id", LONG), ("selected_size", STR),
    ("quantity", INT), ("created_at", TS),
)

FAVORITES = _struct(("user_id", LONG), ("product_id", LONG))

ORDERS = _struct(
    ("order_id", STR), ("user_id", LONG), ("user_name", STR), ("address_id", LONG),
    ("gross", TOTAL), ("discount", TOTAL), ("subtotal", TOTAL), ("vat", TOTAL),
    ("delivery", TOTAL), ("total_payable", TOTAL), ("status", STR), ("created_at", TS),
    ("last_updated_at", TS),
)

ORDER_ITEMS = _struct(
    ("id", LONG), ("order_id", STR), ("user_id", LONG), ("user_name", STR),
    ("product_id", LONG), ("quantity", INT), ("price", MONEY), ("discount_pct", PCT),
    ("size", STR), ("colour", STR), ("stars", INT), ("review", STR),
    ("is_reviewed", BOOL), ("is_approved", BOOL), ("created_at", TS),
)

REQUESTS = _struct(
    ("seq", LONG), ("ts", TS), ("channel", STR), ("op", STR), ("user_id", LONG),
    ("session_id", STR), ("product_id", LONG), ("cart_id", LONG), ("item_id", LONG),
    ("order_id", STR), ("address_id", LONG), ("size", STR), ("quantity", STR),
    ("code", STR), ("status", STR), ("stars", INT), ("review", STR), ("approved", BOOL),
    ("payload", STR),
)

EDITS = _struct(
    ("seq", LONG), ("ts", TS), ("channel", STR), ("op", STR), ("user_id", LONG), ("category_id", LONG), ("payload", STR),
)

# Table name -> declared schema, in the order a full scan reports them.
SHOP_TABLES: dict[str, T.StructType] = {
    "shop_categories": CATEGORIES,
    "shop_subcategories": SUBCATEGORIES,
    "shop_promos": PROMOS,
    "shop_products": PRODUCTS,
    "shop_stock": STOCK,
    "shop_users": USERS,
    "shop_addresses": ADDRESSES,
    "shop_cart": CART,
    "shop_favorites": FAVORITES,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "shop_requests": REQUESTS,
}
# A log of its own, which table scans leave out.
OTHER_TABLES = {"shop_edits": EDITS}

# Sizes of each wear type in display order; a size's ord is its 1-based position.
SIZES: dict[str, list[str]] = {
    "top": ["xs", "s", "m", "l", "xl", "xxl", "xxxl", "xxxxl"],
    "bottom": ["28", "30", "32", "34", "36", "38", "40", "42", "44", "46"],
    "shoes": ["6", "7", "8", "9", "10", "11", "12", "13"],
    "belt": ["s", "m", "l", "xl", "2xl", "3xl"],
    "wallet": ["s", "m", "l"],
}

# Wear types whose wide inventory columns carry a "size_" prefix.
PREFIXED_WEAR_TYPES = ("bottom", "shoes")

# Order statuses as the shop spells them.
ORDER_STATUSES = (
    "order placed", "processing", "out for delivery", "shipped",
    "cancelled by User", "Returned by User",
)


def wide_column(wear_type: str, size: str) -> str:
    """Name of the wide inventory column holding one size."""
    return f"size_{size}" if wear_type in PREFIXED_WEAR_TYPES else size


def size_rows() -> list[tuple[str, str, int]]:
    """(wear_type, size, ord) for every size of every wear type."""
    return [(w, s, i + 1) for w, sizes in SIZES.items() for i, s in enumerate(sizes)]
