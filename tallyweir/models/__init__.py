"""Models trained on topic messages, run history and logs."""
