"""Entity resolution: map source ids and names to clubs and people, to help maintain the reference tables."""
