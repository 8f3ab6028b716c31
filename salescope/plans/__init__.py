"""Business reports as DataFrame functions of a :class:`~salescope.model.ShopTables` bundle.

Each function returns a lazy DataFrame; nothing runs until it is written or counted.
"""
