"""Data sources: declared tables in directories or databases, and ad-click topics."""
