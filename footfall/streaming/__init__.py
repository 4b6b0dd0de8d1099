"""Structured Streaming queries over the ad-click topic and the action feed."""
