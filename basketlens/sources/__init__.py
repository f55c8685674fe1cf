"""Loading raw event and product files, and managing warehouse tables."""
