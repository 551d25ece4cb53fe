"""Exact decimal money arithmetic.

All amounts stay in decimals; ``round`` on a decimal rounds half up, so
2.01 at 50% off gives 1.01 rather than the 1.00 of binary floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier.sources.schemas import MONEY, TOTAL

VAT_RATE = "0.20"
DELIVERY = "25.00"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_or_zero(pct: str | Column) -> Column:
    """A missing percentage counts as no discount."""
    return F.coalesce(col_(pct), F.lit(0).cast("decimal(5,2)"))


def round2(c: Column, dtype=TOTAL) -> Column:
    """Round half up to cents and fix the type."""
    return F.round(c, 2).cast(dtype)


def discounted(price: str | Column, pct: str | Column) -> Column:
    """Unrounded price after a percentage discount."""
    return col_(price) * (F.lit(100) - pct_or_zero(pct)) / F.lit(100)


def sale_price(price: str | Column = "price", pct: str | Column = "discount_pct") -> Column:
    """Sale price rounded half up to cents, a null discount counting as 0."""
    return round2(discounted(price, pct), MONEY)


def line_discount(price: str | Column, pct: str | Column, quantity: str | Column) -> Column:
    """Unrounded discount amount of one cart or order line."""
    return col_(price) * pct_or_zero(pct) / F.lit(100) * col_(quantity)


def checkout_totals(gross: Column, discount: Column, promo_pct: Column | None = None) -> dict[str, Column]:
    """The checkout formula over already summed, unrounded gross and discount.

    VAT is charged on the subtotal before the promo; delivery is flat.
    """
    net = gross - discount
    subtotal = round2(net)
    vat = round2(subtotal * F.lit(VAT_RATE).cast("decimal(3,2)"))
    delivery = F.lit(DELIVERY).cast(TOTAL)
    out = {
        "gross": round2(gross),
        "discount": round2(discount),
        "subtotal": subtotal,
    }
    if promo_pct is not None:
        promo = round2(subtotal * pct_or_zero(promo_pct) / F.lit(100))
        out["promo"] = promo
        out["vat"] = vat
        out["delivery"] = delivery
        out["total"] = round2(net + vat + delivery - promo)
    else:
        out["vat"] = vat
        out["delivery"] = delivery
        out["total"] = round2(net + vat + delivery)
    return out
