"""Input sources: source specifications and recorded tables."""
