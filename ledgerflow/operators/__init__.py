"""DataFrame-to-DataFrame operators of the payment-switch back office."""
