"""DataFrame operators over unit time series: grids, fills, windows, labels, models."""
