"""Jobs that label headlines in batch, maintain the sentiment store and train models."""
