"""Jobs that compose the operators into a billing cycle with durable state."""
