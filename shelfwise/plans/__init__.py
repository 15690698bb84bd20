"""Jobs that build the data marts and publish report sets."""
