"""Seller profit-and-loss analytics on Spark.

Marketplace sellers receive a settlement ledger, storage and intake fee feeds,
advertising debits and campaign statistics every day.  This package turns those
landed feeds into a daily profit-and-loss table per seller and product, and into
the reconciliations, roll-ups and audits built around it.  Every job is one lazy
DataFrame plan keyed by ``(tenant, load_day)``: all sellers and days are computed
together and Spark decides partitioning, shuffles and join strategies.
"""

VAT_RATE = 0.05
"""Value added tax rate applied to net realized sales."""

BACKFILL_DAYS = 109
"""Days a seller without any stored report is backfilled."""
