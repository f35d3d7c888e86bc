"""End-to-end plans: the training job, tuning and model explanation."""
