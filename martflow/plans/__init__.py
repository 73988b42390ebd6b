"""Jobs that compose the operators over the shop's raw tables."""
