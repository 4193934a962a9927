"""Plain-Python versions of the order jobs, one request at a time, for tests."""

from __future__ import annotations

import decimal
import json
import re

_DIGITS = re.compile(r"[0-9]+")
LIMIT = decimal.Decimal("99999999.99")


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def parse_basket(text):
    """(error, [(line_no, product_id, quantity)])."""
    if text is None:
        return "no_lines", None
    try:
        pairs = json.loads(
            text,
            object_pairs_hook=lambda p: ("obj", p),
            parse_float=decimal.Decimal,
            parse_int=decimal.Decimal,
            parse_constant=_reject_constant,
        )
    except (ValueError, _Bad):
        return "bad_basket", None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return "bad_basket", None
    entries = pairs[1]
    if not entries:
        return "no_lines", None
    latest = {}
    for key, value in entries:
        if not _DIGITS.fullmatch(key):
            return "bad_basket", None
        if not isinstance(value, decimal.Decimal):
            return "bad_basket", None
        latest[key] = value
    keys = sorted(latest, key=lambda k: (len(k), k.encode()))
    numbers = [int(k) for k in keys]
    if len(set(numbers)) < len(numbers) or any(n >= 2**63 for n in numbers):
        return "bad_basket", None
    lines = []
    for i, k in enumerate(keys):
        q = latest[k].quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
        if q < -(2**31) or q > 2**31 - 1:
            return "bad_basket", None
        lines.append((i + 1, int(k), int(q)))
    return None, lines


def explode(requests):
    out = []
    for r in requests:
        err, lines = parse_basket(r["basket"])
        if err:
            out.append((r["request_id"], None, None, None, err))
        else:
            out.extend((r["request_id"], ln, pid, q, None) for ln, pid, q in lines)
    return out


def place_serial(requests, customers, products, max_order_id, mode):
    """Requests one at a time in the given order; returns (outcomes, lines, stock).

    ``products`` maps id -> (price, stock); ``customers`` is a set of ids.
    """
    stock = {pid: s for pid, (price, s) in products.items()}
    outcomes, filled_lines, n_placed = [], [], 0
    for r in requests:
        err, lines = parse_basket(r["basket"])
        lines = lines or []
        cust, addr = r["customer_id"], r["shipping_address"]
        bad_cust = cust is not None and cust not in customers
        bad_addr = addr is None or len(addr) > 150
        negative = any(q < 0 for _, _, q in lines)

        def short(pid, q):
            price, s = products.get(pid, (None, None))
            return pid not in products or price is None or stock.get(pid) is None or stock[pid] < q

        reason, fills = None, []
        if mode in ("complete", "standard"):
            first_short = next((pid for _, pid, q in lines if short(pid, q)), None)
            subtotals = [products[pid][0] * q for _, pid, q in lines if pid in products and products[pid][0] is not None]
            overflow = any(s > LIMIT for s in subtotals) or sum(subtotals, decimal.Decimal(0)) > LIMIT
            if mode == "complete":
                checks = [
                    (err == "bad_basket", "bad_basket"),
                    (first_short is not None, f"insufficient_stock:{first_short}"),
                    (bad_cust, "unknown_customer"),
                    (bad_addr, "bad_address"),
                    (negative, "negative_quantity"),
                    (err == "no_lines", "no_lines"),
                    (overflow, "overflow"),
                ]
            else:
                line_reason = None
                for _, pid, q in lines:
                    if short(pid, q):
                        line_reason = f"insufficient_stock:{pid}"
                        break
                    if q < 0:
                        line_reason = "negative_quantity"
                        break
                checks = [
                    (err == "bad_basket", "bad_basket"),
                    (bad_cust, "unknown_customer"),
                    (bad_addr, "bad_address"),
                    (err == "no_lines", "no_lines"),
                    (line_reason is not None, line_reason),
                    (overflow, "overflow"),
                ]
            reason = next((why for bad, why in checks if bad), None)
            if reason is None:
                fills = [(ln, pid, q) for ln, pid, q in lines]
        else:
            checks = [
                (err == "bad_basket", "bad_basket"),
                (bad_cust, "unknown_customer"),
                (bad_addr, "bad_address"),
                (negative, "negative_quantity"),
            ]
            reason = next((why for bad, why in checks if bad), None)
            if reason is None:
                left = dict(stock)
                for ln, pid, q in lines:
                    if not short(pid, q) and left[pid] >= q:
                        fills.append((ln, pid, q))
                        left[pid] -= q
                subtotals = [products[pid][0] * q for _, pid, q in fills]
                if not fills:
                    reason = "no_lines"
                elif any(s > LIMIT for s in subtotals) or sum(subtotals) > LIMIT:
                    reason = "overflow"
                    fills = []
        if reason is not None:
            outcomes.append((r["request_id"], "rejected", None, reason))
            if mode == "partial" and reason in ("no_lines", "overflow"):
                filled_lines.extend((r["request_id"], ln, pid, q, False) for ln, pid, q in lines)
            continue
        n_placed += 1
        for _, pid, q in fills:
            stock[pid] -= q
        status = "placed" if len(fills) == len(lines) else "partial"
        outcomes.append((r["request_id"], status, max_order_id + n_placed, None))
        kept = {ln for ln, _, _ in fills}
        filled_lines.extend((r["request_id"], ln, pid, q, ln in kept) for ln, pid, q in lines)
    return outcomes, filled_lines, stock
