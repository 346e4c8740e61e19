"""Models trained on historical outcomes to predict balance recovery and claim denials."""
