"""DataFrame transformations.

Unless documented otherwise, functions take typed tables as returned by ``Warehouse.table``. The date
dimension is passed in two forms: ``calendar`` retains duplicate keys, as the marts do, and ``dates`` is
deduplicated to one row per key.
"""
