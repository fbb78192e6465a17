"""Machine learning models for workspace data. Predictive models train only on data before their cutoff date."""
