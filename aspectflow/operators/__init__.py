"""DataFrame transformations for reports, metrics and monitors."""
