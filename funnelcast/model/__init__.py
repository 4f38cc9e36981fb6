"""Training, persistence and evaluation of the conversion model."""
