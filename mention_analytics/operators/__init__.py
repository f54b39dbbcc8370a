"""DataFrame-to-DataFrame jobs of the layered pipeline."""
