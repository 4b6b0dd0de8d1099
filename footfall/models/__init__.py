"""Models trained on shopping and ad-click history."""
