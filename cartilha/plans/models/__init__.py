"""Municipal forecasts, risk scores and profiles, intended to allocate support, not assign blame."""
