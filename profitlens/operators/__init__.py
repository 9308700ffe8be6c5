"""DataFrame -> DataFrame steps of the profit analytics."""

from profitlens.operators import analytics, audits, facts, reports, sampling, strategy, supply

__all__ = ["analytics", "audits", "facts", "reports", "sampling", "strategy", "supply"]
