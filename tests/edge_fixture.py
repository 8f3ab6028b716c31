"""A hand-sized shop: five customers, three categories, four products, eight orders, seven lines.

Every row is invented for the tests. It plants the cases the generated tables do not hold:
a shared customer name, a tie, a null segment, a zero-revenue category, a loss, an unsold
category, a customer idle exactly 90 days, a cancelled order setting the as-of date, an
order without lines, a null status and a missing year.
"""

from __future__ import annotations

from tests.conftest import d, m

CUSTOMERS = [
    (1, "Ann Lee", None, None, "North", d("2024-01-05"), "Consumer"),
    (2, "Ann Lee", None, None, "South", d("2024-01-31"), "Corporate"),
    (3, "Bo Kim", None, None, None, d("2024-03-01"), None),
    (4, "Cy Roy", None, None, "North", d("2024-03-15"), "Small Business"),
    (5, "Di Fox", None, None, "South", d("2024-12-30"), "Consumer"),
]
CATEGORIES = [(1, "Tools"), (2, "Samples"), (3, "Unsold")]
PRODUCTS = [
    (1, "Hammer", 1, m("12.00"), m("6.00")),
    (2, "Saw", 1, m("20.00"), m("15.00")),
    (3, "Sticker", 2, m("0.00"), m("0.50")),
    (4, "Crate", 3, m("9.00"), m("4.00")),
]
ORDERS = [
    (1, 1, d("2024-03-31"), "Completed", "North"),
    (2, 1, d("2024-04-01"), "Completed", "North"),
    (3, 2, d("2026-10-02"), "Completed", "West"),
    (4, 3, d("2026-10-01"), "Completed", None),
    (5, 1, d("2026-12-01"), "Completed", "North"),
    (6, 4, d("2026-12-31"), "Cancelled", "North"),
    (7, 4, d("2025-06-15"), "Returned", "North"),
    (8, 2, d("2025-02-01"), None, "South"),
]
ITEMS = [
    (1, 1, 1, 2, m("10.00")),
    (2, 1, 2, 1, m("20.00")),
    (3, 2, 3, 4, m("0.00")),
    (4, 3, 2, 2, m("20.00")),
    (5, 4, 1, 1, m("10.01")),
    (6, 6, 1, 3, m("12.00")),
    (7, 7, 2, 1, m("20.00")),
]
