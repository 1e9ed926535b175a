"""Model stages: feature encoding, training jobs, isolation forest and tree attributions."""
