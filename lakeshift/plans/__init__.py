"""Plans: unload requests checked, completed and resolved to their lake targets."""
