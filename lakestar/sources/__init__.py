"""Storage layer: input definitions, the landing zone, seed files and warehouse tables."""
