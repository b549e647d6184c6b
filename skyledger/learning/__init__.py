"""Statistical weather models with distributed training and inference."""
