"""Training-data preparation: selecting, de-duplicating, tokenising and sharding documents."""
