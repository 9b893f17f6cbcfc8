"""Inputs and table storage: deliveries, CSV text and the keyed-table store."""

from keyloom.sources.store import Layout, TableStore

__all__ = ["Layout", "TableStore"]
