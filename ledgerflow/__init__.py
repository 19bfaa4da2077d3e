"""ledgerflow: Spark jobs for the back office of an instant-payment switch.

Raw broker records from the switch topics become normalised events, transfer
state, an audit journal, participant positions, reconciliation legs, net
settlement positions and the operational reports built on them.  Every
operator is a function from DataFrames to a DataFrame, so the same code runs
in batch, in daily incremental runs and inside streaming micro-batches.
"""

__all__ = ["session", "schemas"]
