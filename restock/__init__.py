"""Reconcile a wholesaler's stock sheets with a shop's product catalog on Spark.

Wide style-by-size stock tables are unpivoted, their SKUs normalised and
matched to a deduplicated catalog, and two reports come out: an import-ready
inventory export of every matched variant, and the in-stock SKUs the catalog
lacks. Runs as a batch job or as a streaming refresh per stock snapshot.
"""

from restock.operators.reshape import AS_CODED, DOCUMENTED
from restock.plans.pipeline import Reconciliation

__all__ = ["AS_CODED", "DOCUMENTED", "Reconciliation"]
