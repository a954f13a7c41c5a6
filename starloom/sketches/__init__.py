"""Compact, mergeable sketches for metrics whose exact computation would shuffle most facts."""
