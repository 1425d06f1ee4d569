"""Models trained on e-commerce events: predictions, recommendations, segmentation and embeddings."""
