"""The weekly review and related reports, computed from the warehouse tables."""
