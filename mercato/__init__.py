"""mercato: Spark jobs for a multi-channel retailer's sales, customer, inventory and catalog data.

The package turns landed shop, ERP, marketplace and marketing feeds into a unified sales
ledger, SKU sales matrices, customer segments, daily stock histories and stock-out reports,
and a change-aware product and content catalog.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst can prune,
push down and plan the work; jobs in ``mercato.plans`` and ``mercato.streaming`` compose
the operators over a folder of Parquet tables and write their results.
"""

__all__ = ["schemas", "session"]
