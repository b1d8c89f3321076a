"""Machine learning models. Each job publishes its predictions and holdout evaluation metrics."""
