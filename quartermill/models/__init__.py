"""Time series models for decomposition, shape analysis, forecasting and risk."""
