"""DataFrame-to-DataFrame operators of the ticket analytics pipeline."""
