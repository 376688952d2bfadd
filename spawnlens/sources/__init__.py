"""Reading the survey layers and writing backups, report bundles and extracts."""
