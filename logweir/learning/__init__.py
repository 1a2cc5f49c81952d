"""Machine learning on stored logs: classification, forecasting, clustering and template mining."""
