"""Statistical models of signal quality, fitted on typed readings."""
