"""The whole shop replayed one request at a time, in plain Python."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from atelier.sources import schemas as S

from tests.sequential import GUEST_OPS, Cart, Guests, norm

CENT = Decimal("0.01")
FORM = {"name": "name", "phone": "phone", "email": "email", "pincode": "postcode", "address": "full_address",
        "locality": "locality", "city": "city", "state": "state", "address_type": "address_type"}


def cents(v):
    return v.quantize(CENT, ROUND_HALF_UP)


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def payload_lines(text):
    """The lines of a cart payload, or None when it cannot be used."""
    lines = parsed(text)
    if not isinstance(lines, list) or not lines:
        return None
    for x in lines:
        if not isinstance(x, dict) or not is_int(x.get("product_id")) or not is_int(x.get("quantity")) or x["quantity"] < 1:
            return None
        try:
            if not isinstance(x.get("product_price"), str) or not Decimal(x["product_price"]).is_finite():
                return None
        except InvalidOperation:
            return None
    return lines


class SequentialShop:
    """Tables as dicts by key, changed by one request after another."""

    def __init__(self, tables, promos):
        self.cart = Cart(tables["shop_cart"])
        self.guests = Guests()
        self.favorites = {(r["user_id"], r["product_id"]) for r in tables["shop_favorites"]}
        self.pending, self.applied = {}, {}
        by_id = lambda name: {r["id"]: dict(r) for r in tables[name]}
        self.items, self.products, self.users, self.addresses = map(by_id, ("shop_order_items", "shop_products", "shop_users", "shop_addresses"))
        self.orders = {r["order_id"]: dict(r) for r in tables["shop_orders"]}
        self.stock = {(r["product_id"], r["size"]): dict(r) for r in tables["shop_stock"]}
        self.codes = {p["code"].lower(): p for p in promos if (p["status"] or "").lower() == "active" and (p["remaining"] or 0) > 0}
        self.last_order = max((int(o[4:]) for o in self.orders if re.fullmatch(r"ALOI\d+", o)), default=0)
        self.last_address = max(self.addresses, default=0)
        self.rejects = set()

    def apply(self, r):
        op = r["op"]
        if op in GUEST_OPS:
            self.guests.apply(r)
        else:
            getattr(self, op)(r)

    def cart_add(self, r):
        self.cart.add(r)

    def cart_quick_add(self, r):
        self.cart.quick(r)

    def cart_edit(self, r):
        self.cart.edit(r)

    def cart_delete(self, r):
        self.cart.delete(r)

    def move_to_cart(self, r):
        self.cart.move_in(r)
        self.fav_remove(r)

    def move_to_wishlist(self, r):
        product = self.cart.move_out(r)
        if product is not None:
            self.favorites.add((r["user_id"], product))

    def login(self, r):
        self.cart.merge(r["user_id"], self.guests.take(r["session_id"]), r["ts"])
        product = self.pending.pop(r["session_id"], None)
        if product is not None:
            self.favorites.add((r["user_id"], product))

    def fav_toggle(self, r):
        self.favorites ^= {(r["user_id"], r["product_id"])}

    def fav_add(self, r):
        self.favorites.add((r["user_id"], r["product_id"]))

    def fav_remove(self, r):
        self.favorites.discard((r["user_id"], r["product_id"]))

    def fav_pending(self, r):
        if r["session_id"] is not None:
            self.pending[r["session_id"]] = r["product_id"]

    def promo_apply(self, r):
        code = norm(r["code"])
        if code in self.codes:
            self.applied[r["user_id"]] = self.codes[code]["discount_pct"]

    def checkout(self, r):
        pct = self.applied.pop(r["user_id"], None) or Decimal(0)
        if r["status"] != "COMPLETED":
            return
        lines = payload_lines(r["payload"])
        if lines is None:
            self.rejects.add(r["seq"])
            return
        self.last_order += 1
        order_id = f"ALOI{self.last_order:06d}"
        gross = discount = Decimal(0)
        for x in lines:
            price, off = Decimal(x["product_price"]), x.get("discount_on_product")
            off = Decimal(str(off)) if isinstance(off, (int, float)) else None
            gross += price * x["quantity"]
            discount += price * (off or 0) / 100 * x["quantity"]
            text = {c: x.get(c) if isinstance(x.get(c), str) else None for c in ("selected_size", "colour")}
            item = max(self.items, default=0) + 1
            self.items[item] = dict.fromkeys(S.ORDER_ITEMS.fieldNames()) | {
                "id": item, "order_id": order_id, "user_id": r["user_id"], "product_id": x["product_id"], "quantity": x["quantity"],
                "price": price, "discount_pct": off, "size": text["selected_size"], "colour": text["colour"],
                "is_reviewed": False, "created_at": r["ts"],
            }
            if is_int(x.get("cart_id")):
                self.cart.delete({"cart_id": x["cart_id"], "user_id": r["user_id"]})
            held = self.stock.get((x["product_id"], norm(text["selected_size"])))
            if held and held["qty"] is not None:
                held["qty"] -= x["quantity"]
        subtotal = cents(gross - discount)
        vat, promo = cents(subtotal * Decimal("0.20")), cents(subtotal * pct / 100)
        self.orders[order_id] = {
            "order_id": order_id, "user_id": r["user_id"], "user_name": None, "address_id": r["address_id"], "gross": cents(gross),
            "discount": cents(discount), "subtotal": subtotal, "vat": vat, "delivery": Decimal(25),
            "total_payable": cents(gross - discount + vat + 25 - promo), "status": "order placed", "created_at": r["ts"], "last_updated_at": r["ts"],
        }

    def order_status(self, r):
        order = self.orders.get(r["order_id"])
        if not r["status"]:
            self.rejects.add(r["seq"])
        elif order and r["channel"] == "staff":
            order.update(status=r["status"], last_updated_at=r["ts"])
        elif order and r["channel"] == "member" and order["user_id"] == r["user_id"]:
            order["status"] = r["status"]

    def review(self, r):
        item = self.items.get(r["item_id"])
        if r["stars"] is None or not r["review"]:
            self.rejects.add(r["seq"])
        elif item and all(item[c] is not None and item[c] == r[c] for c in ("order_id", "product_id", "user_id")):
            item.update(stars=r["stars"], review=r["review"], is_reviewed=True)

    def review_decision(self, r):
        if r["approved"] is not None and r["item_id"] in self.items:
            self.items[r["item_id"]]["is_approved"] = r["approved"]

    def stock_count(self, r):
        form, product = parsed(r["payload"]), self.products.get(r["product_id"])
        wear = norm(product["wear_type"]) if product else None
        if not isinstance(form, dict) or wear not in S.SIZES:
            return
        self.stock = {k: v for k, v in self.stock.items() if k[0] != r["product_id"]}
        for ord_, size in enumerate(S.SIZES[wear], 1):
            qty = form.get(S.wide_column(wear, size))
            self.stock[r["product_id"], size] = {
                "product_id": r["product_id"], "size": size, "wear_type": wear, "ord": ord_, "qty": qty if is_int(qty) else None}

    def signup(self, r):
        form = parsed(r["payload"]) or {}
        email, provider, name = form.get("email"), form.get("provider"), form.get("name")
        taken = {norm(u["email"]) for u in self.users.values()}
        length = form.get("password_length")
        if (
            not re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", email or "")
            or (provider == "local" and not 6 <= (length or 0) <= 16)
            or norm(email) in taken
        ):
            self.rejects.add(r["seq"])
            return
        if provider == "google" and name is not None and form.get("family_name") is not None:
            name = f"{name} {form['family_name']}"
        user = max(self.users, default=0) + 1
        self.users[user] = {"id": user, "name": name or "Anonymous", "email": email, "phone": None, "alt_phone": None,
                            "status": "active", "verified": provider in ("google", "facebook"), "created_at": r["ts"]}

    def address_save(self, r):
        form = parsed(r["payload"]) or {}
        fields = {column: form.get(key) for key, column in FORM.items()} | {"billing_same": form.get("checkbox") == "on"}
        if r["address_id"] is None:
            self.last_address += 1
            self.addresses[self.last_address] = {"id": self.last_address, "user_id": r["user_id"], "country": None, "created_at": r["ts"], **fields}
        elif r["address_id"] in self.addresses:
            self.addresses[r["address_id"]].update(fields)

    def address_delete(self, r):
        self.addresses.pop(r["address_id"], None)

    def assign_variant(self, r):
        form = parsed(r["payload"]) or {}
        for product in form.get("product_ids") or []:
            if product in self.products:
                self.products[product]["variant_name"] = form.get("variant_name")

    def product_edit(self, r):
        product, form = self.products.get(r["product_id"]), parsed(r["payload"])
        if product is None or not isinstance(form, dict):
            return
        for key, value in form.items():
            if key in ("price", "discount_pct"):
                product[key] = None if value is None else Decimal(str(value))
            elif key in ("title", "best_seller") or (key == "main_image" and value is not None):
                product[key] = value

    def product_delete(self, r):
        self.products.pop(r["product_id"], None)

    def tables(self):
        """All tables, with ratings refreshed."""
        stars = {}
        for item in self.items.values():
            if item["is_reviewed"] and item["stars"] is not None:
                stars.setdefault(item["product_id"], []).append(item["stars"])
        for product, given in stars.items():
            if product in self.products:
                mean = Decimal(sum(given)) / len(given)
                self.products[product]["overall_rating"] = mean.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return {
            "shop_addresses": list(self.addresses.values()), "shop_cart": self.cart.rows(),
            "shop_favorites": [{"user_id": u, "product_id": p} for u, p in self.favorites],
            "shop_order_items": list(self.items.values()), "shop_orders": list(self.orders.values()),
            "shop_products": list(self.products.values()), "shop_stock": list(self.stock.values()), "shop_users": list(self.users.values()),
        }
