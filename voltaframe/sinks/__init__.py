"""Writers for result files and reports, and readers that load them back."""
