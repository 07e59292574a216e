"""DataFrame-to-DataFrame operators of both lifetime-value profiles."""
