"""Dashboard reports built from the warehouse, covering catalog market share and adoption trends."""
