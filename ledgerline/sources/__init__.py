"""Sources: raw export lines and the declared schemas that give them types."""
