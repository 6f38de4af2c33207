"""DataFrame operators of the billing cycle: pure DataFrame -> DataFrame functions."""
