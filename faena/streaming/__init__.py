"""Incremental jobs over arriving volume and SKU rows (Structured Streaming).

``volume_cost`` keeps the cost plan of every snapshot current,
``sku_grid`` the type grid of every SKU snapshot, and ``quarantine``
appends unusable volume rows to a side table.  ``state`` holds the running
totals per snapshot that the first two merge each micro-batch into.
"""
