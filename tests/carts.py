"""Long synthetic sessions where floating-point summation order determines whether a checkout sets the cart value."""

import random
from itertools import accumulate

from tests.support import at, make_message


def _build_cart_session(events):
    """Return messages for the (type, price) events and the expected cart value after each, computed sequentially."""

    def apply_event(cart_value, event):
        event_type, price = event
        return (
            cart_value + price
            if event_type == "add_to_cart"
            else cart_value if cart_value > 0 else price
        )

    messages = [
        make_message(i, "s", event_type, at(seconds=i), price=price)
        for i, (event_type, price) in enumerate(events)
    ]
    return messages, list(accumulate(events, apply_event, initial=0.0))[1:]


def cancelling_session():
    """Build a session whose cart value returns to zero, up to rounding error, before every checkout."""
    rng, events = random.Random(1), []
    for _ in range(1_500):
        a, b, c = (round(rng.uniform(5, 200), 2) for _ in range(3))
        events += [
            *(("add_to_cart", price) for price in (a, b, -a, -b)),
            ("checkout_start", c),
            ("add_to_cart", -c),
        ]
    return _build_cart_session(events)


def refunded_session():
    """Build a session whose only negative price is a full refund just before the final purchase."""
    rng = random.Random(2)
    first_price, *prices = (round(rng.uniform(5, 200), 2) for _ in range(3_000))
    cart_adds = [
        ("add_to_cart", price)
        for price in (*prices, -round(first_price + sum(prices), 2))
    ]
    return _build_cart_session(
        [("checkout_start", first_price), *cart_adds, ("purchase", 50.0)]
    )
