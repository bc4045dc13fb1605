"""Statistical models. Pooled models are fitted from Spark aggregates, per-index models in tasks."""
