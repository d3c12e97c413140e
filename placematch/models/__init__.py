"""Models trained on the data to replace hand-tuned rules."""
