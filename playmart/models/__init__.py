"""Models trained on plays: recommendations, churn, listener segments, artist communities and track embeddings."""
