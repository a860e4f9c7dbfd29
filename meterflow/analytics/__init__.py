"""Reports on source data, data quality, energy, demand and supply."""
