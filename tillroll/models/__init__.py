"""Models fitted to customer features: scaling, k-means, a Gaussian mixture, churn risk and future spend."""
