"""Plain sequential replays of the request log, used as the brute-force check.

Each function walks the unique requests one at a time in seq order, exactly
as the shop applies them, over small pandas inputs. They are deliberately
naive: no grouping tricks, just the rules.
"""

from __future__ import annotations

import math
import re


def nn(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
    except ImportError:
        pass
    return v


def sort_key(row):
    """Order rows that may hold nulls: nulls first in every position."""
    return tuple((v is not None, v) for v in row)


def norm(s):
    s = nn(s)
    return None if s is None else s.strip().lower()


def form_qty(q):
    q = nn(q)
    if q is None:
        return 1
    t = q.strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return max(1, min(10, int(t)))
    return 1


def records(pdf):
    return [{k: nn(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def unique_log(requests_pdf, ops=None):
    seen = {}
    for r in records(requests_pdf):
        if ops is None or r["op"] in ops:
            seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


class Cart:
    """A member cart: line id -> line dict, with the id counter."""

    def __init__(self, cart_rows):
        self.lines = {r["id"]: dict(r) for r in cart_rows}
        self.next_id = max(self.lines, default=0)

    def insert(self, user, product, size, qty, ts):
        self.next_id += 1
        self.lines[self.next_id] = {
            "id": self.next_id, "user_id": user, "product_id": product, "selected_size": size,
            "quantity": qty, "created_at": ts,
        }

    def of(self, user, product):
        return [l for l in self.lines.values() if l["user_id"] == user and l["product_id"] == product]

    def add(self, r):
        nk = norm(r["size"])
        hits = [l for l in self.of(r["user_id"], r["product_id"]) if nk is not None and norm(l["selected_size"]) == nk]
        q = form_qty(r["quantity"])
        for l in hits:
            l["quantity"] = q
        if not hits:
            self.insert(r["user_id"], r["product_id"], r["size"], q, r["ts"])

    def quick(self, r):
        if not self.of(r["user_id"], r["product_id"]):
            self.insert(r["user_id"], r["product_id"], None, 1, r["ts"])

    def owned(self, r):
        l = self.lines.get(r["cart_id"])
        return l if l is not None and l["user_id"] == r["user_id"] else None

    def edit(self, r):
        l = self.owned(r)
        if l is None:
            return
        if r["quantity"] is not None:
            l["quantity"] = form_qty(r["quantity"])
        if r["size"] is not None:
            l["selected_size"] = r["size"]

    def delete(self, r):
        if self.owned(r) is not None:
            del self.lines[r["cart_id"]]

    def move_in(self, r):
        self.insert(r["user_id"], r["product_id"], r["size"], form_qty(r["quantity"]), r["ts"])

    def move_out(self, r):
        l = self.owned(r)
        if l is None:
            return None
        del self.lines[r["cart_id"]]
        return l["product_id"]

    def merge(self, user, guest_lines, ts):
        for product in sorted(guest_lines, key=lambda p: (p is not None, p)):
            size, qty = guest_lines[product]
            nk = norm(size)
            if nk is not None and any(norm(l["selected_size"]) == nk for l in self.of(user, product)):
                continue
            self.insert(user, product, size, qty, ts)

    def rows(self):
        return sorted(self.lines.values(), key=lambda l: l["id"])


class Guests:
    """Guest carts: session -> product -> [size, qty, last_seq]."""

    def __init__(self):
        self.carts: dict = {}

    def apply(self, r):
        op, s, p = r["op"], r["session_id"], r["product_id"]
        if s is None:
            return
        cart = self.carts.setdefault(s, {})
        if op == "guest_add":
            if p in cart:
                cart[p][0] = r["size"]
                cart[p][2] = r["seq"]
            else:
                cart[p] = [r["size"], form_qty(r["quantity"]), r["seq"]]
        elif op == "guest_quick_add":
            if p not in cart:
                cart[p] = [None, 1, r["seq"]]
        elif op == "guest_edit":
            if p in cart:
                changed = False
                if r["quantity"] is not None:
                    cart[p][1] = form_qty(r["quantity"])
                    changed = True
                if r["size"] is not None:
                    cart[p][0] = r["size"]
                    changed = True
                if changed:
                    cart[p][2] = r["seq"]
        elif op == "guest_delete":
            cart.pop(p, None)

    def take(self, session):
        cart = self.carts.pop(session, {}) if session is not None else {}
        return {p: (v[0], v[1]) for p, v in cart.items()}


GUEST_OPS = {"guest_add", "guest_quick_add", "guest_edit", "guest_delete"}


def replay_cart(cart_rows, log, ops):
    """Member cart after the requests of ``ops`` (plus guest ops feeding logins)."""
    cart = Cart(cart_rows)
    guests = Guests()
    for r in log:
        op = r["op"]
        if op in GUEST_OPS:
            guests.apply(r)
        elif op not in ops:
            continue
        elif op == "cart_add":
            cart.add(r)
        elif op == "cart_quick_add":
            cart.quick(r)
        elif op == "cart_edit":
            cart.edit(r)
        elif op == "cart_delete":
            cart.delete(r)
        elif op == "move_to_cart":
            cart.move_in(r)
        elif op == "move_to_wishlist":
            cart.move_out(r)
        elif op == "login":
            cart.merge(r["user_id"], guests.take(r["session_id"]), r["ts"])
    return cart.rows()


def guest_carts(log):
    guests = Guests()
    for r in log:
        if r["op"] in GUEST_OPS:
            guests.apply(r)
        elif r["op"] == "login":
            guests.take(r["session_id"])
    out = []
    for s, cart in guests.carts.items():
        for p, (size, qty, last) in cart.items():
            out.append({"session_id": s, "product_id": p, "selected_size": size, "quantity": qty, "last_seq": last})
    return out


def replay_favorites(fav_rows, cart_rows, log, ops):
    """Wishlist pairs after the requests of ``ops``, with the cart evolving alongside."""
    favs = {(r["user_id"], r["product_id"]) for r in fav_rows}
    cart = Cart(cart_rows)
    guests = Guests()
    pending: dict = {}
    cart_ops = {"cart_add", "cart_quick_add", "cart_edit", "cart_delete", "move_to_cart", "move_to_wishlist", "login"}
    for r in log:
        op = r["op"]
        pair = (r["user_id"], r["product_id"])
        if op in GUEST_OPS:
            guests.apply(r)
        if op == "fav_toggle" and op in ops:
            favs.symmetric_difference_update({pair})
        elif op == "fav_add" and op in ops:
            favs.add(pair)
        elif op == "fav_remove" and op in ops:
            favs.discard(pair)
        elif op == "fav_pending" and op in ops:
            if r["session_id"] is not None:
                pending[r["session_id"]] = r["product_id"]
        if op == "login":
            if "login" in ops and r["session_id"] in pending:
                favs.add((r["user_id"], pending.pop(r["session_id"])))
            elif r["session_id"] in pending:
                pending.pop(r["session_id"])
            if "cart" in ops:
                cart.merge(r["user_id"], guests.take(r["session_id"]), r["ts"])
        if op == "move_to_cart" and op in ops:
            cart.move_in(r)
            favs.discard(pair)
        elif op == "move_to_wishlist" and op in ops:
            p = cart.move_out(r)
            if p is not None:
                favs.add((r["user_id"], p))
        elif "cart" in ops and op in cart_ops - {"move_to_cart", "move_to_wishlist", "login"}:
            getattr(cart, {"cart_add": "add", "cart_quick_add": "quick", "cart_edit": "edit", "cart_delete": "delete"}[op])(r)
    return sorted(favs, key=sort_key)


def resolve_promos(log, promos):
    codes = {}
    for p in records(promos):
        if (p["status"] or "").lower() == "active" and p["remaining"] is not None and p["remaining"] > 0:
            codes.setdefault(p["code"].lower(), p)
    applied = {}
    at_checkout = {}
    for r in log:
        u = r["user_id"]
        if r["op"] == "promo_apply":
            c = norm(r["code"])
            if c is not None and c in codes:
                applied[u] = (codes[c], r["seq"])
        elif r["op"] == "checkout":
            at_checkout[r["seq"]] = applied[u][0]["discount_pct"] if u in applied else 0
            applied.pop(u, None)
    return applied, at_checkout


def apply_order_status(order_rows, log):
    orders = {o["order_id"]: dict(o) for o in order_rows}
    for r in log:
        if r["op"] != "order_status" or not r["status"]:
            continue
        o = orders.get(r["order_id"])
        if o is None:
            continue
        if r["channel"] == "staff":
            o["status"] = r["status"]
            o["last_updated_at"] = r["ts"]
        elif r["channel"] == "member" and o["user_id"] == r["user_id"]:
            o["status"] = r["status"]
    return orders
