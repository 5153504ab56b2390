"""Statistical and learned models of battery behaviour."""
